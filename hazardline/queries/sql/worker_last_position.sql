SELECT worker_id, worker_name, ts, zone_id, latitude, longitude, ppe_status, risk_zone, entry_status
FROM @safety_dataset_build
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY worker_id ORDER BY ts DESC, reading_id DESC, ping_id DESC) = 1
