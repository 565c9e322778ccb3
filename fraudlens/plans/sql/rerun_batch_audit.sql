-- Batches whose multiset of rows equals an earlier batch's, compared exactly.
WITH b AS (
    SELECT processed_timestamp, count(*) AS rows,
           list((transaction_time, transaction_amount, is_fraud, data_source)
                ORDER BY transaction_time NULLS FIRST, transaction_amount NULLS FIRST,
                         is_fraud NULLS FIRST, data_source NULLS FIRST) AS content
    FROM txn_detail GROUP BY processed_timestamp
)
SELECT a.processed_timestamp, a.rows, min(e.processed_timestamp) AS original_processed_timestamp
FROM b a JOIN b e
  ON e.processed_timestamp < a.processed_timestamp AND e.rows = a.rows
 AND e.content IS NOT DISTINCT FROM a.content
GROUP BY a.processed_timestamp, a.rows
