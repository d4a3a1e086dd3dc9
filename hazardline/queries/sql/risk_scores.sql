SELECT reading_id, ping_id, ts, zone_id, worker_id, medium_issues, risk_score, risk_level FROM @assessed_dataset
