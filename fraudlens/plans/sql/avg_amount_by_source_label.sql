-- Mean amount per source and label, with the label spelled out.
SELECT data_source, is_fraud,
       CASE is_fraud WHEN 0 THEN 'Non-Fraud' WHEN 1 THEN 'Fraud' END AS label,
       avg(transaction_amount) AS avg_amount
FROM txn_detail
GROUP BY data_source, is_fraud
