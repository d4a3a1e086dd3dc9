-- The compound-risk rules on the relation `records`, which the including statement defines.
WITH facts AS (
    SELECT *,
           coalesce(gas_level, 0) AS gas, coalesce(temperature, 0) AS heat, coalesce(vibration, 0) AS shake,
           coalesce(pressure, 0) AS bar, coalesce(noise_level, 0) AS noise,
           maintenance_status IS NOT DISTINCT FROM 'Overdue' AS overdue,
           ppe_status IS DISTINCT FROM 'OK' AS unprotected,
           permit_status IS DISTINCT FROM 'Valid' AS unpermitted,
           entry_status IS NOT DISTINCT FROM 'Restricted' AS trespass
    FROM records
), counted AS (
    SELECT *, (gas > 55)::INT + (heat > 45)::INT + (shake > 5.5)::INT + (bar > 7)::INT + (noise > 85)::INT
              + overdue::INT + unprotected::INT + unpermitted::INT AS medium_issues
    FROM facts
), matched AS (
    SELECT *, list_filter([
        (1, gas > 70, 25, 'High gas level detected'),
        (1, gas > 55 AND gas <= 70, 12, 'Gas level is above normal'),
        (2, heat > 55, 18, 'High temperature in work area'),
        (2, heat > 45 AND heat <= 55, 9, 'Temperature is slightly high'),
        (3, shake > 7, 18, 'High machine vibration'),
        (3, shake > 5.5 AND shake <= 7, 8, 'Machine vibration needs attention'),
        (4, bar > 8, 15, 'Pressure level is high'),
        (5, noise > 90, 10, 'Noise level may affect worker safety'),
        (6, overdue, 15, 'Maintenance is overdue'),
        (7, unprotected, 18, 'PPE violation found'),
        (8, risk_zone = 'High-Risk', 10, 'Worker present in high-risk zone ' || coalesce(zone_id, 'Unknown Zone')),
        (9, trespass, 12, 'Worker entered restricted zone'),
        (10, unpermitted, 14, 'Invalid or expired work permit'),
        (11, gas > 70 AND zone_id IN ('Zone-A', 'Chemical Storage'), 20, 'Critical gas exposure risk'),
        (12, shake > 7 AND overdue, 18, 'Machine failure risk due to vibration and overdue maintenance'),
        (13, heat > 50 AND unprotected, 15, 'Heat safety violation because PPE is missing'),
        (14, trespass AND unpermitted, 18, 'Unauthorized hazardous zone entry'),
        (15, medium_issues >= 4, 15, 'Multiple medium risks are happening together')
    ]::STRUCT(number INT, holds BOOLEAN, points INT, reason VARCHAR)[], lambda rule: rule.holds) AS hits
    FROM counted
), scored AS (
    SELECT *,
           least(100, 10 + coalesce(list_sum([hit.points FOR hit IN hits]), 0))::INT AS risk_score,
           CASE WHEN len(hits) = 0 THEN ['No major issue detected'] ELSE [hit.reason FOR hit IN hits] END AS reasons,
           lower(array_to_string([hit.reason FOR hit IN hits], ' ')) AS words
    FROM matched
), advised AS (
    SELECT *, flatten([
        CASE WHEN words LIKE '%gas%' THEN ['Evacuate workers from the affected zone.',
             'Start ventilation and stop ignition sources.', 'Notify the safety officer immediately.'] END,
        CASE WHEN regexp_matches(words, 'temperature|heat') THEN ['Reduce worker exposure time in the hot area.',
             'Check cooling system and heat shields.'] END,
        CASE WHEN regexp_matches(words, 'vibration|maintenance') THEN [
             'Shut down the machine if vibration keeps increasing.', 'Schedule urgent maintenance inspection.'] END,
        CASE WHEN words LIKE '%ppe%' THEN ['Alert the supervisor about PPE violation.',
             'Restrict worker entry until PPE is corrected.'] END,
        CASE WHEN regexp_matches(words, 'permit|restricted') THEN ['Verify work permit before allowing entry.',
             'Record the unauthorized entry event.'] END
    ]) AS advice
    FROM scored
)
SELECT *,
       CASE WHEN risk_score < 40 THEN 'Low' WHEN risk_score < 65 THEN 'Medium'
            WHEN risk_score < 85 THEN 'High' ELSE 'Critical' END AS risk_level,
       CASE WHEN len(advice) = 0 THEN ['Continue monitoring and follow standard safety checklist.']
            ELSE advice END AS actions
FROM advised
