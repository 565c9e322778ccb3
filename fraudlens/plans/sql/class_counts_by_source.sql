-- Rows per source and label, labels 0 and 1 shown for every source present.
SELECT data_source, is_fraud, CAST(sum(n) AS BIGINT) AS n
FROM (
    SELECT data_source, coalesce(is_fraud, 0) AS is_fraud, count(*) AS n FROM txn_detail GROUP BY 1, 2
    UNION ALL
    SELECT s.data_source, l.is_fraud, 0
    FROM (SELECT DISTINCT data_source FROM txn_detail) s, (VALUES (0), (1)) l(is_fraud)
)
GROUP BY data_source, is_fraud
