-- One-row overview of the store.
SELECT count(*) AS total_transactions,
       coalesce(string_agg(DISTINCT data_source, ', ' ORDER BY data_source), '') AS data_sources,
       min(processed_timestamp) AS first_processed,
       max(processed_timestamp) AS last_processed,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(*) FILTER (WHERE is_fraud = 1) / count(*) END AS fraud_rate_pct,
       coalesce(sum(transaction_amount), 0.0::DOUBLE) AS total_amount
FROM txn_detail
