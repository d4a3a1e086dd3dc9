WITH observed AS (
    SELECT [hit.number FOR hit IN hits IF hit.number <= 10] AS hazards, count(*) AS size,
           count(*) FILTER (risk_label IN ('High', 'Critical')) AS labelled
    FROM @assessed_distinct_rows
    GROUP BY hazards
), combinations AS (
    SELECT list_filter(range(1, 11), lambda number: (choice >> (number - 1)) & 1 = 1) AS members
    FROM range(1024) t(choice)
), supports AS (
    SELECT members, sum(size)::BIGINT AS support, sum(labelled)::BIGINT AS labelled_alerts,
           sum(size) / (SELECT sum(size) FROM observed) AS share
    FROM combinations JOIN observed ON list_has_all(hazards, members)
    GROUP BY members
)
SELECT array_to_string(members, '+') AS pattern, support, labelled_alerts,
       share / (SELECT product(one.share) FROM supports one
                WHERE len(one.members) = 1 AND list_contains(supports.members, one.members[1])) AS lift
FROM supports
WHERE len(members) >= 2 AND support * 1000 >= (SELECT sum(size) FROM observed)
