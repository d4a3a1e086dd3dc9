SELECT * FROM work_permits
QUALIFY row_number() OVER (PARTITION BY worker_id, zone_id ORDER BY valid_to DESC NULLS LAST, permit_id) = 1
