WITH readings AS @filled_readings, pings AS (FROM worker_location)
FROM @joined_rows
