WITH readings AS (
    SELECT DISTINCT reading_id, zone_id, date_trunc('hour', ts) AS hour_start, gas_level, temperature, vibration
    FROM @filled_readings
    WHERE zone_id = 'Chemical Storage' AND ts IS NOT NULL
), measured AS (
    FROM readings UNPIVOT (value FOR measure IN (gas_level, temperature, vibration))
)
SELECT zone_id, measure, hour_start, count(*) AS value_count,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value,
       (SELECT avg(earlier.value) FROM measured earlier
        WHERE earlier.measure = own.measure
          AND earlier.hour_start BETWEEN own.hour_start - INTERVAL 23 HOURS AND own.hour_start) AS trailing_mean
FROM measured own
GROUP BY zone_id, measure, hour_start
