-- Per source and pooled: count, fraud count and rate, mean, min and max.
SELECT data_source, false AS is_combined, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       100.0::DOUBLE * count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate_pct,
       avg(transaction_amount) AS avg_amount,
       min(transaction_amount) AS min_amount, max(transaction_amount) AS max_amount
FROM txn_detail GROUP BY data_source
UNION ALL
SELECT NULL, true, count(*), count(*) FILTER (WHERE is_fraud = 1),
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(*) FILTER (WHERE is_fraud = 1) / count(*) END,
       avg(transaction_amount), min(transaction_amount), max(transaction_amount)
FROM txn_detail
