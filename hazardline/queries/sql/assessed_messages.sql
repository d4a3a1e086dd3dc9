WITH objects AS (
    SELECT DISTINCT message_id, received_at,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM gateway_messages
), texts AS (
    SELECT *, json_keys(body) AS names,
           json_extract_string(body, ['temperature', 'gas_level', 'vibration', 'pressure', 'noise_level']) AS measures
    FROM objects
), records AS (
    SELECT message_id, received_at,
           body IS NOT NULL AND len(list_filter(measures,
               lambda text: NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))) = 0 AS accepted,
           coalesce(body ->> 'zone_id', 'Unknown Zone') AS zone_id,
           try_cast(measures[1] AS DOUBLE) AS temperature, try_cast(measures[2] AS DOUBLE) AS gas_level,
           try_cast(measures[3] AS DOUBLE) AS vibration, try_cast(measures[4] AS DOUBLE) AS pressure,
           try_cast(measures[5] AS DOUBLE) AS noise_level,
           if('ppe_status' IN names, body ->> 'ppe_status', 'OK') AS ppe_status,
           if('permit_status' IN names, body ->> 'permit_status', 'Valid') AS permit_status,
           body ->> 'risk_zone' AS risk_zone,
           body ->> 'entry_status' AS entry_status,
           body ->> 'maintenance_status' AS maintenance_status
    FROM texts
)
FROM @assessed_records
