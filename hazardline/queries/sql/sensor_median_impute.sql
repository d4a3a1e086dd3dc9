SELECT * EXCLUDE (risk_label, received_at, raw),
       (list_count([temperature, gas_level, vibration, pressure, noise_level])
        - list_count([raw.temperature, raw.gas_level, raw.vibration, raw.pressure, raw.noise_level])
       )::INT AS filled_count
FROM @filled_readings
