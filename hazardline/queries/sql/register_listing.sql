SELECT register, entry_id, zone_id, worker_id, allowed_task, valid_from, valid_to, last_maintenance_date, next_due_date,
       fault_history_count, stored_status, status_asof,
       nullif(count(stored_status) OVER (PARTITION BY register, stored_status), 0) AS status_count
FROM (
    SELECT *, 'permit' AS register, permit_id AS entry_id, permit_status AS stored_status,
           CASE WHEN valid_to > TIMESTAMP '2025-06-08 12:00:00' THEN 'Valid' ELSE 'Expired' END AS status_asof
    FROM @permit_register_upsert
    UNION ALL BY NAME
    SELECT *, 'machine' AS register, machine_id AS entry_id, maintenance_status AS stored_status,
           CASE WHEN next_due_date > DATE '2025-06-18' THEN 'OK' WHEN next_due_date >= DATE '2025-06-08' THEN 'Due Soon'
                WHEN next_due_date < DATE '2025-06-08' THEN 'Overdue' END AS status_asof
    FROM @machine_register_upsert
)
