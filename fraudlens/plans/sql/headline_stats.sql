-- Total rows, rows per known source, fraud count and fraud rate.
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE data_source = 'kaggle_fraud') AS kaggle_fraud_rows,
       count(*) FILTER (WHERE data_source = 'bank_sim') AS bank_sim_rows,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(*) FILTER (WHERE is_fraud = 1) / count(*) END AS fraud_rate_pct
FROM txn_detail
