SELECT *, row_number() OVER (ORDER BY high_vibration_readings DESC, days_overdue DESC,
                                      fault_history_count DESC NULLS LAST, machine_id) AS priority
FROM (
    SELECT machine_id, zone_id, (DATE '2025-06-01' - next_due_date)::INT AS days_overdue, fault_history_count,
           (SELECT count(DISTINCT reading_id) FROM @readings_without_nan r
            WHERE r.zone_id = m.zone_id AND r.vibration > 7) AS high_vibration_readings
    FROM @machine_register_upsert m
    WHERE next_due_date < DATE '2025-06-01'
)
