WITH last_readings AS (
    SELECT i.incident_id, i.zone_id, i.severity, r.reading_id, r.ts AS reading_ts
    FROM incident_logs i
    LEFT JOIN sensor_data r ON i.zone_id = r.zone_id AND r.ts <= i.ts
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY r.ts DESC, r.reading_id DESC) = 1
), scenes AS (
    SELECT reading_id, max(risk_score) AS risk_score,
           list_sort(list_filter(list(DISTINCT worker_id), lambda worker: worker <> 'Unknown')) AS workers
    FROM @assessed_dataset
    GROUP BY reading_id
)
FROM last_readings LEFT JOIN scenes USING (reading_id)
