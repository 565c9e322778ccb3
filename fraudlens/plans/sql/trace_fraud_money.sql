WITH RECURSIVE moved AS (
  SELECT DISTINCT nameOrig, nameDest, step, isFraud FROM bank_feed
  WHERE nameDest IS NOT NULL AND coalesce(upper(trim(type)), '') <> 'CASH_IN'
), reached(account, step) AS (
  SELECT nameDest, step FROM moved WHERE isFraud = 1
  UNION
  SELECT m.nameDest, m.step FROM reached r JOIN moved m ON m.nameOrig = r.account AND m.step > r.step
)
SELECT account, min(step) AS first_step,
       account IN (SELECT nameDest FROM moved WHERE isFraud = 1) AS from_fraud
FROM reached GROUP BY account
