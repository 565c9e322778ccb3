-- Per-batch totals, a batch being the rows of one processing time.
SELECT processed_timestamp, is_fraud, data_source,
       sum(transaction_amount) AS total_amount,
       count(transaction_time) AS transaction_count
FROM txn_detail
GROUP BY processed_timestamp, is_fraud, data_source
