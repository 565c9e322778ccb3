WITH paid AS (
  SELECT DISTINCT source_key, nameDest, nameOrig, step,
         CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount
  FROM bank_feed WHERE nameDest IS NOT NULL
)
SELECT p.source_key, count(*) AS recent_payments, sum(q.amount) AS recent_amount,
       count(DISTINCT q.nameOrig) AS recent_senders
FROM paid p JOIN paid q ON q.nameDest = p.nameDest AND q.step BETWEEN p.step - 23 AND p.step
GROUP BY p.source_key
