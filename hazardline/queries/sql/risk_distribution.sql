SELECT risk_label, count(*) AS row_count, (row_number() OVER (ORDER BY count(*) DESC, risk_label))::INT AS row_no
FROM @safety_dataset_build
WHERE risk_label IS NOT NULL
GROUP BY risk_label
