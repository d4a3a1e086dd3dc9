SELECT zone_id, zone_class, count(*) AS pings,
       count(*) FILTER (risk_zone IS NULL) AS unreported, count(*) FILTER (risk_zone <> zone_class) AS mismatches
FROM (SELECT DISTINCT *,
             if(zone_id IN ('Zone-A', 'Furnace Area', 'Chemical Storage'), 'High-Risk', 'Normal') AS zone_class
      FROM worker_location)
WHERE zone_id IS NOT NULL
GROUP BY zone_id, zone_class
