WITH records AS (SELECT DISTINCT * FROM @safety_dataset_build)
FROM @assessed_records
