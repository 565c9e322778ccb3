-- Stored transactions with the label of their latest report.
WITH found AS (
    SELECT txn_id, arg_max(is_fraud, (reported_at, report_no)) AS label
    FROM fraud_reports
    WHERE txn_id IS NOT NULL AND reported_at IS NOT NULL AND is_fraud IN (0, 1)
    GROUP BY txn_id
)
SELECT id, transaction_time, transaction_amount, coalesce(label, is_fraud) AS is_fraud, data_source,
       processed_timestamp, processed_hour, processed_day, avg_amount_by_source, amount_to_avg_ratio, fraud_score
FROM txn_detail LEFT JOIN found ON txn_id = id
