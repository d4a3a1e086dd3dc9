WITH checked AS (
    SELECT w.ping_id, w.ts, w.worker_id, w.zone_id, p.permit_id AS candidate, p.permit_status,
           p.permit_id IS NOT NULL
           AND (p.valid_from IS NULL OR p.valid_to IS NULL OR w.ts BETWEEN p.valid_from AND p.valid_to) AS in_force
    FROM worker_location w
    LEFT JOIN work_permits p ON w.worker_id = p.worker_id AND w.zone_id = p.zone_id
    WHERE w.ts IS NOT NULL AND w.worker_id IS NOT NULL AND w.zone_id IS NOT NULL
)
SELECT ping_id, ts, worker_id, zone_id,
       CASE WHEN bool_or(in_force AND permit_status = 'Valid') THEN 'covered'
            WHEN bool_or(in_force) THEN 'not_valid'
            WHEN count(candidate) > 0 THEN 'out_of_period' ELSE 'no_permit' END AS verdict,
       min(candidate) FILTER (in_force AND permit_status = 'Valid') AS permit_id
FROM checked
GROUP BY ping_id, ts, worker_id, zone_id
