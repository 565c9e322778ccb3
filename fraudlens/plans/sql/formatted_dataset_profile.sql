-- The dataset profile as display text.
WITH p AS (
    SELECT data_source, false AS is_combined, count(*) AS total_transactions,
           count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
           100.0::DOUBLE * count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate_pct,
           avg(transaction_amount) AS avg_amount,
           quantile_cont(transaction_amount, 0.5) AS median_amount,
           max(transaction_amount) AS max_amount
    FROM txn_detail GROUP BY data_source
    UNION ALL
    SELECT NULL, true, count(*), count(*) FILTER (WHERE is_fraud = 1),
           CASE WHEN count(*) = 0 THEN NULL
                ELSE 100.0::DOUBLE * count(*) FILTER (WHERE is_fraud = 1) / count(*) END,
           avg(transaction_amount), quantile_cont(transaction_amount, 0.5), max(transaction_amount)
    FROM txn_detail
)
SELECT data_source, is_combined,
       format('{:,}', total_transactions) AS total_transactions,
       format('{:,}', fraud_count) AS fraud_count,
       format('{:.4f}', fraud_rate_pct) || '%' AS fraud_rate,
       '$' || format('{:.2f}', avg_amount) AS avg_amount,
       '$' || format('{:.2f}', median_amount) AS median_amount,
       '$' || format('{:.2f}', max_amount) AS max_amount
FROM p
