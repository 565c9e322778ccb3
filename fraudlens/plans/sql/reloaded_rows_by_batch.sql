-- Per batch: rows, and rows whose content an earlier batch already held.
WITH c AS (
    SELECT transaction_time, transaction_amount, is_fraud, data_source, processed_timestamp, count(*) AS n
    FROM txn_detail GROUP BY ALL
), f AS (
    SELECT transaction_time, transaction_amount, is_fraud, data_source, min(processed_timestamp) AS first_ts
    FROM txn_detail GROUP BY ALL
)
SELECT c.processed_timestamp, CAST(sum(c.n) AS BIGINT) AS rows,
       CAST(coalesce(sum(c.n) FILTER (WHERE c.processed_timestamp > f.first_ts), 0) AS BIGINT) AS reloaded_rows,
       sum(c.n) = coalesce(sum(c.n) FILTER (WHERE c.processed_timestamp > f.first_ts), 0) AS fully_reloaded
FROM c JOIN f
  ON c.transaction_time IS NOT DISTINCT FROM f.transaction_time
 AND c.transaction_amount IS NOT DISTINCT FROM f.transaction_amount
 AND c.is_fraud IS NOT DISTINCT FROM f.is_fraud
 AND c.data_source IS NOT DISTINCT FROM f.data_source
GROUP BY c.processed_timestamp
