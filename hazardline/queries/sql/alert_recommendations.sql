WITH records AS (
    SELECT *, coalesce(zone_id, 'Unknown Zone') || ' - ' || risk_label || ' - ' || worker_name AS heading
    FROM @numbered_labelled_alerts
    WHERE row_no <= 8
), assessed AS @assessed_records
SELECT row_no AS alert_no, heading, 'reason' AS kind,
       generate_subscripts(reasons, 1)::INT AS item_no, unnest(reasons) AS item
FROM assessed
UNION ALL
SELECT row_no, heading, 'action', generate_subscripts(actions, 1)::INT, unnest(actions) FROM assessed
