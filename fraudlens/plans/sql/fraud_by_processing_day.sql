-- Rows, fraud count and amount per UTC processing date and source.
SELECT CAST(timezone('UTC', processed_timestamp) AS DATE) AS processed_date, data_source,
       count(*) AS n,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       sum(transaction_amount) AS total_amount
FROM txn_detail
GROUP BY 1, 2
