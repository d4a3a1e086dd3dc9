SELECT zone_id, (least(size, 120) - age + 1)::INT AS row_no, reading_id, ts,
       temperature, gas_level, vibration, pressure, noise_level, risk_label, age <= 20 AS is_recent
FROM (
    SELECT *, count(*) OVER (PARTITION BY zone_id) AS size,
           row_number() OVER (PARTITION BY zone_id ORDER BY ts DESC, reading_id DESC, ping_id DESC) AS age
    FROM @safety_dataset_build
    WHERE zone_id IS NOT NULL AND ts IS NOT NULL
)
WHERE age <= 120
