-- Rows, fraud count and amount per UTC processing hour and source.
SELECT CAST(hour(timezone('UTC', processed_timestamp)) AS INTEGER) AS processed_hour, data_source,
       count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       sum(transaction_amount) AS total_amount
FROM txn_detail
GROUP BY 1, 2
