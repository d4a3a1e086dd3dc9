SELECT risk_label, (row_number() OVER (ORDER BY risk_label) - 1)::INT AS label_index, count(*) AS examples,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM @complete_rows
WHERE risk_label IS NOT NULL
GROUP BY risk_label
