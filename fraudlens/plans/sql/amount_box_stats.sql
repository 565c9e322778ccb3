-- Tukey box numbers per label and source: quartiles at (n-1)p, whiskers and outliers.
WITH q AS (
    SELECT is_fraud, data_source,
           quantile_cont(transaction_amount, 0.25) AS q1,
           quantile_cont(transaction_amount, 0.5) AS median,
           quantile_cont(transaction_amount, 0.75) AS q3
    FROM txn_detail GROUP BY is_fraud, data_source
), f AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f.is_fraud, f.data_source, f.q1, f.median, f.q3,
       min(t.transaction_amount) FILTER (WHERE t.transaction_amount >= f.lo) AS whisker_low,
       max(t.transaction_amount) FILTER (WHERE t.transaction_amount <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE t.transaction_amount < f.lo OR t.transaction_amount > f.hi) AS outlier_count
FROM f JOIN txn_detail t
  ON t.is_fraud IS NOT DISTINCT FROM f.is_fraud AND t.data_source IS NOT DISTINCT FROM f.data_source
GROUP BY f.is_fraud, f.data_source, f.q1, f.median, f.q3
