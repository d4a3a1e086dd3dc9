SELECT incident_id, count(reading_id) AS readings,
       count(*) FILTER (risk_label IN ('High', 'Critical')) AS labelled_alerts,
       avg(gas_level) AS mean_gas_level, avg(temperature) AS mean_temperature, avg(vibration) AS mean_vibration
FROM (SELECT DISTINCT * FROM incident_logs) i
LEFT JOIN (SELECT DISTINCT * FROM @readings_without_nan) r
       ON i.zone_id = r.zone_id AND r.ts BETWEEN i.ts - INTERVAL 30 MINUTES AND i.ts
GROUP BY incident_id
