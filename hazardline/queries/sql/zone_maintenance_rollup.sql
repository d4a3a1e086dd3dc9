SELECT zone_id,
       avg(fault_history_count) AS fault_history_count,
       CASE WHEN count(*) FILTER (maintenance_status = 'Overdue') > 0 THEN 'Overdue' ELSE 'OK' END AS maintenance_status
FROM maintenance_logs
WHERE zone_id IS NOT NULL
GROUP BY zone_id
