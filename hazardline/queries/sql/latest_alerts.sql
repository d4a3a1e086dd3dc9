SELECT row_no, reading_id, ping_id, ts, zone_id, worker_name, risk_label,
       gas_level, temperature, ppe_status, permit_status
FROM @numbered_labelled_alerts
WHERE row_no <= 15
