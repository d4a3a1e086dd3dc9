SELECT zone_id, count(*) AS alert_count, (row_number() OVER (ORDER BY count(*) DESC, zone_id))::INT AS row_no
FROM @safety_dataset_build
WHERE risk_label IN ('High', 'Critical') AND zone_id IS NOT NULL
GROUP BY zone_id
