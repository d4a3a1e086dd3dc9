WITH inside AS (
    SELECT DISTINCT w.ping_id, w.ts, w.worker_id, w.zone_id, z.zone_id AS located_zone,
           2 * 6371000 * asin(least(1, sqrt(sin(radians(w.latitude - z.latitude) / 2) ** 2
               + cos(radians(w.latitude)) * cos(radians(z.latitude))
                 * sin(radians(w.longitude - z.longitude) / 2) ** 2)))
               AS distance_m
    FROM (FROM worker_location WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) w, plant_zones z
    WHERE distance_m <= z.radius_m
)
SELECT *, located_zone IN ('Zone-A', 'Furnace Area', 'Chemical Storage') AS is_high_risk
FROM inside
WHERE ping_id NOT IN (SELECT ping_id FROM inside WHERE zone_id = located_zone)
QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY distance_m, located_zone) = 1
