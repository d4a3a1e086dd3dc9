WITH marked AS (
    SELECT worker_id, ts, zone_id, risk_score,
           ts - lag(ts) OVER (PARTITION BY worker_id ORDER BY ts) > INTERVAL 10 MINUTES AS after_gap
    FROM @assessed_distinct_rows
    WHERE worker_id <> 'Unknown' AND risk_level IN ('High', 'Critical')
)
SELECT worker_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS alerts,
       count(DISTINCT zone_id) AS zones, max(risk_score) AS peak_score
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY worker_id ORDER BY ts) AS episode FROM marked)
GROUP BY worker_id, episode
