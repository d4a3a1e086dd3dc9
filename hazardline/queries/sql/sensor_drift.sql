WITH cells AS (
    SELECT zone_id, ts >= TIMESTAMP '2025-05-25' AS recent, measure, value
    FROM (SELECT DISTINCT * FROM @readings_without_nan WHERE zone_id IS NOT NULL AND ts IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (temperature, gas_level, vibration, pressure, noise_level))
), periods AS (
    SELECT zone_id, measure, recent, avg(value) AS mean, 1 - count(value) / count(*) AS missing_share,
           if(min(value) < max(value), stddev_pop(value), NULL) AS spread
    FROM cells
    GROUP BY ALL
)
SELECT zone_id, measure, e.mean AS earlier_mean, r.mean AS recent_mean,
       e.missing_share AS earlier_missing_share, r.missing_share AS recent_missing_share,
       (r.mean - e.mean) / e.spread AS shift
FROM (FROM periods WHERE NOT recent) e
FULL JOIN (FROM periods WHERE recent) r USING (zone_id, measure)
