WITH rated AS (
    SELECT risk_label, risk_level FROM @assessed_dataset WHERE risk_label IN ('Critical', 'High', 'Low', 'Medium')
), tallies AS (
    SELECT entry,
           (SELECT count(*) FROM rated WHERE risk_label = entry) AS support,
           (SELECT count(*) FROM rated WHERE risk_level = entry) AS claimed,
           (SELECT count(*) FROM rated WHERE risk_label = entry AND risk_level = entry) AS correct
    FROM (VALUES ('Critical'), ('High'), ('Low'), ('Medium')) levels(entry)
), shares AS (
    SELECT *, coalesce(correct / nullif(claimed, 0), 0) AS p, coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, greatest(sum(support) OVER (), 1) AS total
    FROM tallies
)
SELECT entry, p AS precision, r AS recall, f AS f1_score, support FROM shares
UNION ALL
SELECT 'accuracy', sum(correct / total), sum(correct / total), sum(correct / total),
       sum(support)::BIGINT FROM shares
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM shares
UNION ALL
SELECT 'weighted avg', sum(p * support / total), sum(r * support / total), sum(f * support / total),
       sum(support)::BIGINT
FROM shares
