WITH source_rows AS (
    SELECT 'sensor_data' AS table_name, reading_id::VARCHAR AS id, zone_id, [
        if(ts IS NULL, 'missing_time', NULL),
        if(received_at - ts > INTERVAL 10 MINUTES, 'late', NULL),
        if(list_count([temperature, gas_level, vibration, pressure, noise_level]) < 5, 'missing_measure', NULL)
    ] AS faults
    FROM @readings_without_nan
    UNION ALL
    SELECT 'worker_location', ping_id::VARCHAR, zone_id, [
        if(ts IS NULL, 'missing_time', NULL),
        if(received_at - ts > INTERVAL 10 MINUTES, 'late', NULL),
        if(NOT EXISTS (FROM sensor_data r WHERE r.ts = w.ts AND r.zone_id = w.zone_id), 'no_reading', NULL)
    ]
    FROM worker_location w
    UNION ALL
    SELECT 'maintenance_logs', log_id::VARCHAR, zone_id,
           [if(last_maintenance_date > next_due_date, 'reversed_dates', NULL)]
    FROM maintenance_logs
    UNION ALL
    SELECT 'work_permits', permit_id, zone_id, [if(valid_from > valid_to, 'reversed_dates', NULL)] FROM work_permits
    UNION ALL
    SELECT 'incident_logs', incident_id::VARCHAR, zone_id, [if(ts IS NULL, 'missing_time', NULL)] FROM incident_logs
), checked AS (
    SELECT table_name, faults || [
        if(row_number() OVER (PARTITION BY table_name, id) > 1, 'repeated_row', NULL),
        CASE WHEN zone_id IS NULL THEN 'missing_zone'
             WHEN zone_id NOT IN (SELECT zone_id FROM plant_zones) THEN 'unknown_zone' END
    ] AS faults
    FROM source_rows
), checks AS (
    SELECT table_name, unnest(['repeated_row', 'missing_zone', 'unknown_zone'] || own) AS check_name
    FROM (VALUES ('sensor_data', ['missing_time', 'late', 'missing_measure']),
                 ('worker_location', ['missing_time', 'late', 'no_reading']),
                 ('maintenance_logs', ['reversed_dates']),
                 ('work_permits', ['reversed_dates']),
                 ('incident_logs', ['missing_time'])) t(table_name, own)
)
SELECT table_name, check_name, count(*) FILTER (list_contains(faults, check_name)) AS failing_rows,
       count(faults) AS total_rows
FROM checks LEFT JOIN checked USING (table_name)
GROUP BY table_name, check_name
