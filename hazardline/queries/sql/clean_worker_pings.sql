SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude,
                  coalesce(ppe_status, 'OK') AS ppe_status, coalesce(risk_zone, 'Normal') AS risk_zone,
                  coalesce(entry_status, 'Allowed') AS entry_status)
FROM worker_location
