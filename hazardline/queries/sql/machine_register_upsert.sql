SELECT machine_id, * EXCLUDE (machine_id)
FROM maintenance_logs
WHERE machine_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY last_maintenance_date DESC NULLS LAST, log_id DESC) = 1
