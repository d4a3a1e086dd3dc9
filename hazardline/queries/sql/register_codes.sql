SELECT DISTINCT 'permit' AS kind, permit_id AS source_id, zone_id,
       'P-' || worker_id || '-' || replace(zone_id, ' ', '') AS code
FROM work_permits
WHERE worker_id IS NOT NULL AND zone_id IS NOT NULL
UNION ALL
SELECT 'machine', machine_id, zone_id,
       printf('M-%d%02d', zone_no, row_number() OVER (PARTITION BY zone_id ORDER BY machine_id))
FROM (SELECT DISTINCT machine_id, zone_id FROM maintenance_logs WHERE machine_id IS NOT NULL)
JOIN (SELECT zone_id, row_number() OVER (ORDER BY zone_id) AS zone_no FROM plant_zones) USING (zone_id)
