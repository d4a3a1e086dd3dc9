-- Dataset rows from the relations `readings` (filled) and `pings`, which the including statement defines.
SELECT *,
       (maintenance_status = 'Overdue')::INT AS maintenance_overdue,
       (ppe_status <> 'OK')::INT AS ppe_violation,
       (permit_status <> 'Valid')::INT AS invalid_permit,
       (entry_status = 'Restricted')::INT AS restricted_entry
FROM (
    SELECT r.reading_id, w.ping_id, r.ts, r.zone_id,
           r.temperature, r.gas_level, r.vibration, r.pressure, r.noise_level, r.machine_status, r.risk_label,
           coalesce(w.worker_id, 'Unknown') AS worker_id,
           coalesce(w.worker_name, 'Unknown') AS worker_name,
           if(isnan(w.latitude), NULL, w.latitude) AS latitude,
           if(isnan(w.longitude), NULL, w.longitude) AS longitude,
           coalesce(w.ppe_status, 'OK') AS ppe_status,
           coalesce(w.risk_zone, 'Normal') AS risk_zone,
           coalesce(w.entry_status, 'Allowed') AS entry_status,
           coalesce(m.fault_history_count, 0) AS fault_history_count,
           coalesce(m.maintenance_status, 'OK') AS maintenance_status,
           coalesce(p.allowed_task, 'No active permit') AS allowed_task,
           p.valid_from, p.valid_to,
           CASE WHEN p.valid_from IS NOT NULL AND p.valid_to IS NOT NULL
                     AND r.ts NOT BETWEEN p.valid_from AND p.valid_to
                THEN 'Expired' ELSE coalesce(p.permit_status, 'Invalid') END AS permit_status
    FROM readings r
    LEFT JOIN pings w ON r.ts = w.ts AND r.zone_id = w.zone_id
    LEFT JOIN @zone_maintenance_rollup m ON r.zone_id = m.zone_id
    LEFT JOIN @newest_permits p ON w.worker_id = p.worker_id AND r.zone_id = p.zone_id
)
