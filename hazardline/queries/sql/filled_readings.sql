-- Every reading with its gaps filled; `raw` keeps the reading as it was.
SELECT r.reading_id, r.ts, r.zone_id,
       coalesce(r.temperature, m.temperature) AS temperature,
       coalesce(r.gas_level, m.gas_level) AS gas_level,
       coalesce(r.vibration, m.vibration) AS vibration,
       coalesce(r.pressure, m.pressure) AS pressure,
       coalesce(r.noise_level, m.noise_level) AS noise_level,
       coalesce(r.machine_status, 'Running') AS machine_status,
       r.risk_label, r.received_at, r AS raw
FROM @readings_without_nan r
LEFT JOIN (SELECT zone_id, median(temperature) AS temperature, median(gas_level) AS gas_level,
                  median(vibration) AS vibration, median(pressure) AS pressure, median(noise_level) AS noise_level
           FROM @readings_without_nan GROUP BY zone_id) m ON r.zone_id = m.zone_id
