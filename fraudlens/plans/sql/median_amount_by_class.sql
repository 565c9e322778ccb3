-- Exact median amount per fraud label, interpolating between the middle two.
SELECT is_fraud, quantile_cont(transaction_amount, 0.5) AS median_amount
FROM txn_detail
GROUP BY is_fraud
