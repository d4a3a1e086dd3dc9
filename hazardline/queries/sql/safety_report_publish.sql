SELECT unnest(range(1, 11))::INT AS row_no,
       unnest(['Total Records', 'Total Alerts', 'Critical Risks', 'High Risk Zones', 'Worker Violations',
               'Maintenance Issues', 'Permit Violations', 'Average Gas Level', 'Average Temperature',
               'Average Vibration']) AS metric,
       unnest([total_records::VARCHAR, total_alerts::VARCHAR, critical_risks::VARCHAR, high_risk_zones,
               worker_violations::VARCHAR, maintenance_issues::VARCHAR, permit_violations::VARCHAR,
               average_gas_level::VARCHAR, average_temperature::VARCHAR, average_vibration::VARCHAR]) AS metric_value,
       '01-06-2025 06:00' AS generated_on
FROM @daily_summary
