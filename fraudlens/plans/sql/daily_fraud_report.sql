-- Count, total, mean, min and max amount per fraud label and source.
SELECT is_fraud, data_source,
       count(*) AS transaction_count,
       sum(transaction_amount) AS total_amount,
       sum(transaction_amount) / count(*) AS avg_amount,
       min(transaction_amount) AS min_amount,
       max(transaction_amount) AS max_amount
FROM txn_detail
GROUP BY is_fraud, data_source
