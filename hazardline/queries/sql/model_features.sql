WITH encoded AS (
    SELECT reading_id, ping_id, (dense_rank() OVER (ORDER BY risk_label) - 1)::INT AS label_index,
           [(temperature - avg(temperature) OVER (), stddev_pop(temperature) OVER ()),
            (gas_level - avg(gas_level) OVER (), stddev_pop(gas_level) OVER ()),
            (vibration - avg(vibration) OVER (), stddev_pop(vibration) OVER ()),
            (pressure - avg(pressure) OVER (), stddev_pop(pressure) OVER ()),
            (noise_level - avg(noise_level) OVER (), stddev_pop(noise_level) OVER ()),
            (fault_history_count - avg(fault_history_count) OVER (), stddev_pop(fault_history_count) OVER ()),
            (maintenance_overdue - avg(maintenance_overdue) OVER (), stddev_pop(maintenance_overdue) OVER ()),
            (ppe_violation - avg(ppe_violation) OVER (), stddev_pop(ppe_violation) OVER ()),
            (invalid_permit - avg(invalid_permit) OVER (), stddev_pop(invalid_permit) OVER ()),
            (restricted_entry - avg(restricted_entry) OVER (), stddev_pop(restricted_entry) OVER ())] AS spreads,
           [dense_rank() OVER (ORDER BY zone_id NULLS LAST),
            dense_rank() OVER (ORDER BY machine_status NULLS LAST),
            dense_rank() OVER (ORDER BY ppe_status NULLS LAST),
            dense_rank() OVER (ORDER BY risk_zone NULLS LAST),
            dense_rank() OVER (ORDER BY entry_status NULLS LAST),
            dense_rank() OVER (ORDER BY maintenance_status NULLS LAST),
            dense_rank() OVER (ORDER BY permit_status NULLS LAST)] AS places
    FROM @complete_rows
    WHERE risk_label IS NOT NULL
), widths AS (
    SELECT list(width ORDER BY part) AS widths
    FROM (SELECT part, max(places[part]) AS width FROM encoded, range(1, 8) parts(part) GROUP BY part)
)
SELECT reading_id, ping_id, label_index,
       [coalesce(spread[1] / nullif(spread[2], 0), 0) FOR spread IN spreads] AS scaled,
       [(places[part] - 1 + list_sum(widths[1:part]) - widths[part])::INT FOR part IN range(1, 8)] AS slots,
       list_sum(widths)::INT AS slot_count
FROM encoded, widths
