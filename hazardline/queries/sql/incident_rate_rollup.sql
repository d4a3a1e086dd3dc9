WITH counted AS (
    SELECT zone_id, unit_name,
           (SELECT count(DISTINCT reading_id) FROM sensor_data r WHERE r.zone_id = z.zone_id) AS taken,
           (SELECT count(DISTINCT incident_id) FROM incident_logs i WHERE i.zone_id = z.zone_id) AS logged,
           (SELECT count(DISTINCT incident_id) FROM incident_logs i
            WHERE i.zone_id = z.zone_id AND severity IN ('High', 'Critical')) AS severe
    FROM plant_zones z
)
SELECT CASE WHEN zone_id IS NOT NULL THEN 'zone' WHEN unit_name IS NOT NULL THEN 'unit' ELSE 'plant' END AS scope,
       coalesce(zone_id, unit_name, 'All') AS area,
       sum(taken)::BIGINT AS readings, sum(logged)::BIGINT AS incidents, sum(severe)::BIGINT AS severe_incidents,
       1000 * sum(logged) / nullif(sum(taken), 0) AS incidents_per_1000
FROM counted
GROUP BY ROLLUP (unit_name, zone_id)
