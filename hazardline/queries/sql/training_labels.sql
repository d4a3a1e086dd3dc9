WITH records AS (
    SELECT r.*, w.ping_id, w.ppe_status, w.risk_zone, w.entry_status,
           coalesce(m.maintenance_status, 'OK') AS maintenance_status,
           CASE WHEN p.permit_id IS NULL THEN 'Invalid' ELSE p.permit_status END AS permit_status
    FROM @readings_without_nan r
    JOIN worker_location w ON r.ts = w.ts AND r.zone_id = w.zone_id
    LEFT JOIN @zone_maintenance_rollup m ON r.zone_id = m.zone_id
    LEFT JOIN (FROM work_permits QUALIFY row_number() OVER (PARTITION BY worker_id, zone_id ORDER BY permit_id) = 1) p
           ON w.worker_id = p.worker_id AND w.zone_id = p.zone_id
)
SELECT reading_id, ping_id, maintenance_status, permit_status, risk_score AS derived_score, risk_level AS derived_label
FROM @assessed_records
