-- Rounding as a decimal sends a value that is written with a final 5 upwards.
SELECT reading_id,
       if(temperature < 20, 20, temperature) AS temperature,
       if(gas_level < 5, 5, gas_level) AS gas_level,
       if(vibration < 0.5, 0.5, vibration) AS vibration,
       if(pressure < 1, 1, pressure) AS pressure,
       if(noise_level < 45, 45, noise_level) AS noise_level,
       len(list_filter([r.temperature < 20, r.gas_level < 5, r.vibration < 0.5, r.pressure < 1, r.noise_level < 45],
                       lambda low: low))::INT AS raised_count
FROM (
    SELECT reading_id,
           round(temperature::DECIMAL(18, 9), 2)::DOUBLE AS temperature,
           round(gas_level::DECIMAL(18, 9), 2)::DOUBLE AS gas_level,
           round(vibration::DECIMAL(18, 9), 2)::DOUBLE AS vibration,
           round(pressure::DECIMAL(18, 9), 2)::DOUBLE AS pressure,
           round(noise_level::DECIMAL(18, 9), 2)::DOUBLE AS noise_level
    FROM @readings_without_nan
) r
