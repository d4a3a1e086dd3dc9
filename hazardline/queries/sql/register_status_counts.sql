SELECT register, status, count(*) AS row_count,
       (row_number() OVER (PARTITION BY register ORDER BY count(*) DESC, status))::INT AS row_no
FROM (SELECT 'maintenance' AS register, maintenance_status AS status FROM maintenance_logs
      UNION ALL SELECT 'permit', permit_status FROM work_permits)
WHERE status IS NOT NULL
GROUP BY register, status
