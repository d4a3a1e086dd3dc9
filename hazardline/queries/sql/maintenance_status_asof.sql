SELECT DISTINCT log_id, machine_id, zone_id, maintenance_status,
       (next_due_date - DATE '2025-06-01')::INT AS days_until_due,
       CASE WHEN days_until_due > 10 THEN 'OK' WHEN days_until_due >= 0 THEN 'Due Soon'
            WHEN days_until_due < 0 THEN 'Overdue' END AS status_asof
FROM maintenance_logs
