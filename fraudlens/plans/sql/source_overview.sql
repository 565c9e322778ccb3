-- Per registered source, with or without stored rows.
SELECT r.data_source,
       count(t.data_source) AS n,
       count(*) FILTER (WHERE t.is_fraud = 1) AS fraud_count,
       CASE WHEN count(t.data_source) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(*) FILTER (WHERE t.is_fraud = 1) / count(t.data_source) END AS fraud_rate_pct,
       coalesce(sum(t.transaction_amount), 0.0::DOUBLE) AS total_amount,
       avg(t.transaction_amount) AS avg_amount
FROM feed_registry r LEFT JOIN txn_detail t ON t.data_source = r.data_source
WHERE r.data_source IS NOT NULL
GROUP BY r.data_source
