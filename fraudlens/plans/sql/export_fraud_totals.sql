-- Row count and total amount per fraud label and source.
SELECT is_fraud, data_source, count(*) AS count, sum(transaction_amount) AS total_amount
FROM txn_detail
GROUP BY is_fraud, data_source
