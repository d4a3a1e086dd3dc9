FROM @safety_dataset_build
WHERE list_count([temperature, gas_level, vibration, pressure, noise_level]) = 5
