SELECT count(DISTINCT zone_id) AS total_zones,
       count(DISTINCT worker_id) AS total_workers,
       count(*) FILTER (risk_label IN ('High', 'Critical')) AS active_alerts,
       count(*) FILTER (risk_label = 'Critical') AS critical_risks,
       count(DISTINCT zone_id) FILTER (maintenance_status = 'Overdue') AS overdue_zones
FROM @safety_dataset_build
