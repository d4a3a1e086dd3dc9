WITH clock AS (
    SELECT TIMESTAMP '2025-05-15 14:00:00' AS moment
), known_updates AS (
    SELECT permit_updates.* FROM permit_updates, clock WHERE changed_at <= moment AND received_at <= moment
), permits AS (
    WITH permit_updates AS (FROM known_updates) FROM @permit_register_upsert
), last_readings AS (
    FROM sensor_data, clock
    WHERE ts <= moment AND received_at <= moment
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY ts DESC, reading_id DESC) = 1
), last_pings AS (
    FROM worker_location, clock
    WHERE ts <= moment AND received_at <= moment AND worker_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY worker_id ORDER BY ts DESC, ping_id DESC) = 1
), placed AS (
    SELECT worker_id, zone_id, EXISTS (
        FROM permits p
        WHERE p.worker_id = w.worker_id AND p.zone_id = w.zone_id AND permit_status = 'Valid'
          AND (valid_from IS NULL OR valid_to IS NULL OR moment BETWEEN valid_from AND valid_to)
    ) AS covered
    FROM last_pings w
), present AS (
    SELECT zone_id, list(worker_id ORDER BY worker_id) AS everyone,
           list(worker_id ORDER BY worker_id) FILTER (NOT covered) AS uncovered
    FROM placed GROUP BY zone_id
)
SELECT zone_id, reading_id, ts AS reading_ts, risk_label,
       (SELECT count(DISTINCT s.reading_id) FROM sensor_data s, clock c
        WHERE s.zone_id = z.zone_id AND s.ts <= c.moment AND s.received_at > c.moment) AS pending_readings,
       coalesce(everyone, []) AS workers, coalesce(uncovered, []) AS uncovered_workers
FROM plant_zones z LEFT JOIN last_readings USING (zone_id) LEFT JOIN present USING (zone_id)
