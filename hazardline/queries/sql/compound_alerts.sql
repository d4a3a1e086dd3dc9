WITH records AS (FROM @safety_dataset_build ORDER BY ts DESC NULLS LAST, reading_id, ping_id LIMIT 200)
SELECT (row_number() OVER (ORDER BY ts DESC NULLS LAST, reading_id, ping_id))::INT AS row_no,
       ts, zone_id, worker_name, risk_score, risk_level,
       array_to_string(reasons[1:3], '; ') AS reasons, array_to_string(actions[1:3], '; ') AS actions
FROM @assessed_records
WHERE risk_level IN ('High', 'Critical')
QUALIFY row_no <= 40
