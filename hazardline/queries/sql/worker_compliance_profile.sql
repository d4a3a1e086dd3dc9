WITH seen AS (
    SELECT *, risk_level IN ('High', 'Critical') AS is_alert FROM @assessed_distinct_rows WHERE worker_id <> 'Unknown'
)
SELECT worker_id,
       count(*) AS observations,
       count(DISTINCT zone_id) AS zones_visited,
       sum(ppe_violation)::BIGINT AS ppe_violations,
       sum(invalid_permit)::BIGINT AS permit_violations,
       sum(restricted_entry * invalid_permit)::BIGINT AS unauthorized_entries,
       count(*) FILTER (is_alert) AS alerts,
       avg(risk_score) AS mean_score,
       (SELECT zone_id FROM seen other WHERE other.worker_id = seen.worker_id AND is_alert
        GROUP BY zone_id ORDER BY count(*) DESC, zone_id LIMIT 1) AS top_alert_zone,
       max(ts) FILTER (is_alert) AS last_alert_at
FROM seen
GROUP BY worker_id
