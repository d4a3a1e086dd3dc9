WITH split AS (
    SELECT line_id, file_name,
           [nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM sensor_file_lines
    WHERE line_text NOT IN (
        '', 'ts,zone_id,temperature,gas_level,vibration,pressure,noise_level,machine_status,risk_label')
), checked AS (
    SELECT *, CASE
        WHEN len(fields) <> 9 THEN 'bad_field_count'
        WHEN fields[1] IS NOT NULL AND (
            try_cast(fields[1] AS TIMESTAMP) IS NULL
            OR NOT regexp_full_match(fields[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        ) THEN 'bad_time'
        WHEN list_bool_or([NOT regexp_full_match(number, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                           FOR number IN fields[3:7]]) THEN 'bad_number'
        ELSE 'accepted' END AS status
    FROM split
)
SELECT line_id, file_name, status, kept[1]::TIMESTAMP AS ts, kept[2] AS zone_id,
       nullif(kept[3], 'NaN')::DOUBLE AS temperature, nullif(kept[4], 'NaN')::DOUBLE AS gas_level,
       nullif(kept[5], 'NaN')::DOUBLE AS vibration, nullif(kept[6], 'NaN')::DOUBLE AS pressure,
       nullif(kept[7], 'NaN')::DOUBLE AS noise_level, kept[8] AS machine_status, kept[9] AS risk_label
FROM (SELECT *, if(status = 'accepted', fields, NULL) AS kept FROM checked)
