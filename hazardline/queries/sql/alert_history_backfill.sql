SELECT reading_id, ping_id, ts::DATE AS alert_date, ts, zone_id, worker_id, risk_score, risk_level, reasons, actions
FROM @assessed_distinct_rows
WHERE risk_level IN ('High', 'Critical')
