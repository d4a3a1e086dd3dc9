SELECT DISTINCT permit_id, worker_id, zone_id, permit_status,
       CASE WHEN valid_to > TIMESTAMP '2025-06-01' THEN 'Valid' ELSE 'Expired' END AS status_asof,
       coalesce(permit_status = 'Valid' AND status_asof = 'Expired', false) AS is_stale
FROM work_permits
