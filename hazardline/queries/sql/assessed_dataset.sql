WITH records AS @safety_dataset_build
FROM @assessed_records
