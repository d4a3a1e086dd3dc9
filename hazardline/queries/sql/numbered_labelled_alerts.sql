SELECT *, (row_number() OVER (ORDER BY ts DESC NULLS LAST, reading_id, ping_id))::INT AS row_no
FROM @safety_dataset_build
WHERE risk_label IN ('High', 'Critical')
