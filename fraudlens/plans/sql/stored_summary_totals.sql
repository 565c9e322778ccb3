-- Totals per label and source from the stored per-batch summaries.
SELECT is_fraud, data_source, count(*) AS summary_rows,
       CAST(sum(transaction_count) AS BIGINT) AS transaction_count,
       sum(total_amount) AS total_amount
FROM txn_batch_summary
GROUP BY is_fraud, data_source
