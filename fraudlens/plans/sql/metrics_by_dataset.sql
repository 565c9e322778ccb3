-- Seven metrics as rows; card, bank and pooled datasets as columns.
WITH d AS (
    SELECT data_source AS dataset, is_fraud, transaction_amount FROM txn_detail
    WHERE data_source IN ('kaggle_fraud', 'bank_sim')
    UNION ALL
    SELECT 'combined', is_fraud, transaction_amount FROM txn_detail
), s AS (
    SELECT dataset,
           CAST(count(*) AS DOUBLE) AS total_transactions,
           CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) AS fraud_count,
           100.0::DOUBLE * count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate_pct,
           avg(transaction_amount) AS avg_amount,
           quantile_cont(transaction_amount, 0.5) AS median_amount,
           min(transaction_amount) AS min_amount,
           max(transaction_amount) AS max_amount
    FROM d GROUP BY dataset
), l AS (
    SELECT dataset, 'total_transactions' AS metric, total_transactions AS value FROM s
    UNION ALL SELECT dataset, 'fraud_count', fraud_count FROM s
    UNION ALL SELECT dataset, 'fraud_rate_pct', fraud_rate_pct FROM s
    UNION ALL SELECT dataset, 'avg_amount', avg_amount FROM s
    UNION ALL SELECT dataset, 'median_amount', median_amount FROM s
    UNION ALL SELECT dataset, 'min_amount', min_amount FROM s
    UNION ALL SELECT dataset, 'max_amount', max_amount FROM s
), m(ord, metric) AS (
    VALUES (0, 'total_transactions'), (1, 'fraud_count'), (2, 'fraud_rate_pct'), (3, 'avg_amount'),
           (4, 'median_amount'), (5, 'min_amount'), (6, 'max_amount')
)
SELECT m.metric,
       coalesce(max(l.value) FILTER (WHERE l.dataset = 'kaggle_fraud'),
                CASE WHEN m.ord < 2 THEN 0.0::DOUBLE END) AS kaggle_fraud,
       coalesce(max(l.value) FILTER (WHERE l.dataset = 'bank_sim'),
                CASE WHEN m.ord < 2 THEN 0.0::DOUBLE END) AS bank_sim,
       coalesce(max(l.value) FILTER (WHERE l.dataset = 'combined'),
                CASE WHEN m.ord < 2 THEN 0.0::DOUBLE END) AS combined
FROM m LEFT JOIN l ON l.metric = m.metric
GROUP BY m.ord, m.metric
ORDER BY m.ord
