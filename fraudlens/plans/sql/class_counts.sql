-- Rows per fraud label (NULL counted as 0), labels 0 and 1 always present.
SELECT is_fraud, CAST(sum(n) AS BIGINT) AS n
FROM (
    SELECT coalesce(is_fraud, 0) AS is_fraud, count(*) AS n FROM txn_detail GROUP BY 1
    UNION ALL SELECT 0, 0
    UNION ALL SELECT 1, 0
)
GROUP BY is_fraud
ORDER BY is_fraud
