SELECT DISTINCT * FROM @safety_dataset_build
