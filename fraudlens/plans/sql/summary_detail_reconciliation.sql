-- Stored summaries checked against stored detail rows per label and source.
WITH d AS (
    SELECT is_fraud, data_source, count(*) AS c, coalesce(sum(transaction_amount), 0.0::DOUBLE) AS a
    FROM txn_detail GROUP BY 1, 2
), s AS (
    SELECT is_fraud, data_source, CAST(coalesce(sum(transaction_count), 0) AS BIGINT) AS c,
           coalesce(sum(total_amount), 0.0::DOUBLE) AS a
    FROM txn_batch_summary GROUP BY 1, 2
), j AS (
    SELECT coalesce(d.is_fraud, s.is_fraud) AS is_fraud,
           CASE WHEN d.c IS NOT NULL THEN d.data_source ELSE s.data_source END AS data_source,
           coalesce(d.c, 0) AS detail_count, coalesce(s.c, 0) AS summary_count,
           coalesce(d.a, 0.0::DOUBLE) AS detail_amount, coalesce(s.a, 0.0::DOUBLE) AS summary_amount
    FROM d FULL OUTER JOIN s
      ON d.is_fraud IS NOT DISTINCT FROM s.is_fraud AND d.data_source IS NOT DISTINCT FROM s.data_source
)
SELECT is_fraud, data_source, detail_count, summary_count,
       detail_count - summary_count AS count_diff,
       detail_amount, summary_amount, detail_amount - summary_amount AS amount_diff,
       detail_count = summary_count
         AND abs(detail_amount - summary_amount) <= 1e-6 * greatest(abs(detail_amount), abs(summary_amount))
         AS matches
FROM j
