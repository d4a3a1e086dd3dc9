WITH gaps AS (
    SELECT DISTINCT reading_id, raw FROM @filled_readings
    WHERE reading_id IN (SELECT reading_id FROM @sensor_median_impute WHERE filled_count > 0)
), records AS (
    SELECT zone_id, ppe_status, risk_zone, entry_status, permit_status, maintenance_status,
           raw.temperature, raw.gas_level, raw.vibration, raw.pressure, raw.noise_level,
           risk_score AS filled_score, risk_level AS filled_level
    FROM @assessed_dataset JOIN gaps USING (reading_id)
)
SELECT zone_id, risk_level AS raw_level, filled_level, count(*) AS row_count,
       sum(filled_score - risk_score)::BIGINT AS added_points
FROM @assessed_records
GROUP BY ALL
