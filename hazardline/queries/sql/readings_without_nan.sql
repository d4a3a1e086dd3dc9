SELECT * REPLACE (if(isnan(temperature), NULL, temperature) AS temperature,
                  if(isnan(gas_level), NULL, gas_level) AS gas_level,
                  if(isnan(vibration), NULL, vibration) AS vibration,
                  if(isnan(pressure), NULL, pressure) AS pressure,
                  if(isnan(noise_level), NULL, noise_level) AS noise_level)
FROM sensor_data
