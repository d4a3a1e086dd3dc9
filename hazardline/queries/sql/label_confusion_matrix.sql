SELECT risk_label,
       count(*) FILTER (risk_level = 'Critical') AS critical, count(*) FILTER (risk_level = 'High') AS high,
       count(*) FILTER (risk_level = 'Low') AS low, count(*) FILTER (risk_level = 'Medium') AS medium
FROM (VALUES ('Critical'), ('High'), ('Low'), ('Medium')) levels(risk_label)
LEFT JOIN @assessed_dataset USING (risk_label)
GROUP BY risk_label
