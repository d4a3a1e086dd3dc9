SELECT row_no, strftime(ts, '%Y-%m-%d %H:%M') AS time_text, zone_id, worker_name,
       risk_level || ' (' || risk_score || ')' AS risk_text, left(reasons, 90) AS reason_text
FROM @daily_safety_alerts
WHERE row_no <= 10
