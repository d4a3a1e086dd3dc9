WITH rated AS (
    SELECT reading_id, max(risk_score) AS score,
           bool_or(EXISTS (FROM incident_logs i WHERE i.ts = d.ts AND i.zone_id = d.zone_id)) AS had_incident
    FROM @assessed_dataset d
    GROUP BY reading_id
)
SELECT threshold::INT AS threshold, count(reading_id) AS flagged, count(*) FILTER (had_incident) AS caught,
       coalesce(caught / nullif(flagged, 0), 0) AS precision,
       coalesce(caught / nullif((SELECT count(*) FROM rated WHERE had_incident), 0), 0) AS recall
FROM range(10, 101) thresholds(threshold)
LEFT JOIN rated ON score >= threshold
GROUP BY threshold
