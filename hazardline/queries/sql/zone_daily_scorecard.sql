SELECT ts::DATE AS report_date, zone_id,
       count(*) AS total_records,
       count(*) FILTER (risk_label IN ('High', 'Critical')) AS labelled_alerts,
       count(*) FILTER (risk_level IN ('High', 'Critical')) AS rule_alerts,
       max(risk_score) AS peak_score,
       count(DISTINCT worker_id) FILTER (worker_id <> 'Unknown') AS workers,
       sum(ppe_violation)::BIGINT AS worker_violations,
       sum(invalid_permit)::BIGINT AS permit_violations,
       sum(restricted_entry)::BIGINT AS restricted_entries,
       avg(gas_level) AS average_gas_level, avg(temperature) AS average_temperature, avg(vibration) AS average_vibration
FROM @assessed_dataset
WHERE ts IS NOT NULL AND zone_id IS NOT NULL
GROUP BY report_date, zone_id
