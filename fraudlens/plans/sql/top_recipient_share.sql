-- The 20 recipients with the most bank rows and their share of rows and amount.
WITH per AS (
    SELECT "nameDest" AS recipient, count(*) AS n, count(*) FILTER (WHERE "isFraud" = 1) AS fraud_count,
           sum(amount) AS total_amount
    FROM bank_feed WHERE "nameDest" IS NOT NULL GROUP BY 1
), t AS (SELECT count(*) AS rows, sum(amount) AS amount FROM bank_feed)
SELECT recipient, n, 100.0::DOUBLE * n / t.rows AS row_share_pct, total_amount,
       100.0::DOUBLE * total_amount / t.amount AS amount_share_pct, fraud_count
FROM per, t
ORDER BY n DESC, recipient ASC
LIMIT 20
