-- Mean amount per source beside the mean pooled over every row.
SELECT data_source, false AS is_combined, avg(transaction_amount) AS avg_amount
FROM txn_detail GROUP BY data_source
UNION ALL
SELECT NULL, true, avg(transaction_amount) FROM txn_detail
