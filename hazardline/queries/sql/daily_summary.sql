SELECT count(*) AS total_records,
       count(*) FILTER (risk_label IN ('High', 'Critical')) AS total_alerts,
       count(*) FILTER (risk_label = 'Critical') AS critical_risks,
       (SELECT coalesce(string_agg(zone_id, ', ' ORDER BY row_no), '') FROM @alerts_by_zone WHERE row_no <= 3)
           AS high_risk_zones,
       count(*) FILTER (ppe_status <> 'OK') AS worker_violations,
       count(*) FILTER (maintenance_status = 'Overdue') AS maintenance_issues,
       count(*) FILTER (permit_status <> 'Valid') AS permit_violations,
       round(avg(gas_level), 2) AS average_gas_level,
       round(avg(temperature), 2) AS average_temperature,
       round(avg(vibration), 2) AS average_vibration
FROM @safety_dataset_build
