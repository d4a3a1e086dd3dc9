SELECT reading_id, ping_id,
       coalesce((temperature - avg(temperature) OVER ()) / nullif(stddev_pop(temperature) OVER (), 0), 0)
           AS temperature,
       coalesce((gas_level - avg(gas_level) OVER ()) / nullif(stddev_pop(gas_level) OVER (), 0), 0) AS gas_level,
       coalesce((vibration - avg(vibration) OVER ()) / nullif(stddev_pop(vibration) OVER (), 0), 0) AS vibration,
       coalesce((pressure - avg(pressure) OVER ()) / nullif(stddev_pop(pressure) OVER (), 0), 0) AS pressure,
       coalesce((noise_level - avg(noise_level) OVER ()) / nullif(stddev_pop(noise_level) OVER (), 0), 0) AS noise_level
FROM @complete_rows
