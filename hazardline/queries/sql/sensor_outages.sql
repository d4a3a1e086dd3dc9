SELECT *, (epoch_us(resumed_at) - epoch_us(silent_from)) // 60000000 AS silent_minutes
FROM (SELECT zone_id, ts AS silent_from, lead(ts) OVER (PARTITION BY zone_id ORDER BY ts) AS resumed_at
      FROM sensor_data
      WHERE zone_id IS NOT NULL AND ts IS NOT NULL)
WHERE resumed_at > silent_from + INTERVAL 60 MINUTES
