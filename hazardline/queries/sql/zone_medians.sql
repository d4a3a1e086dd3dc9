SELECT zone_id, median(temperature) AS median_temperature, median(gas_level) AS median_gas_level,
       median(vibration) AS median_vibration, median(pressure) AS median_pressure,
       median(noise_level) AS median_noise_level
FROM @readings_without_nan
WHERE zone_id IS NOT NULL AND coalesce(temperature, gas_level, vibration, pressure, noise_level) IS NOT NULL
GROUP BY zone_id
