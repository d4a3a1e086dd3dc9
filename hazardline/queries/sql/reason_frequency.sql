WITH given AS (
    SELECT zone_id, unnest(reasons) AS reason, zone_alerts
    FROM (SELECT zone_id, reasons, count(*) OVER (PARTITION BY zone_id) AS zone_alerts
          FROM @assessed_distinct_rows WHERE zone_id IS NOT NULL AND risk_level IN ('High', 'Critical'))
)
SELECT zone_id, reason, count(*) AS alerts, count(*) / any_value(zone_alerts) AS alert_share,
       (row_number() OVER (PARTITION BY zone_id ORDER BY count(*) DESC, reason))::INT AS row_no
FROM given
GROUP BY zone_id, reason
