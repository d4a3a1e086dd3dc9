SELECT zone_id, (row_number() OVER (ORDER BY zone_id))::INT AS row_no
FROM (SELECT DISTINCT zone_id FROM sensor_data WHERE zone_id IS NOT NULL)
