SELECT 'zone_list' AS view_name, count(DISTINCT zone_id) AS row_count FROM sensor_data
UNION ALL SELECT 'overview_kpis', count(*) FROM @overview_kpis
UNION ALL SELECT 'risk_distribution', count(*) FROM @risk_distribution
UNION ALL SELECT 'alerts_by_zone', count(*) FROM @alerts_by_zone
UNION ALL SELECT 'latest_alerts', count(*) FROM @latest_alerts
UNION ALL SELECT 'zone_sensor_trend', count(*) FROM @zone_sensor_trend
UNION ALL SELECT 'compound_alerts', count(*) FROM @compound_alerts
UNION ALL SELECT 'worker_last_position', count(*) FROM @worker_last_position
UNION ALL SELECT 'register_status_counts', count(*) FROM @register_status_counts
UNION ALL SELECT 'alert_recommendations', count(*) FROM @alert_recommendations
