-- Both registered feeds renamed to canonical columns, tagged and stacked; NULLs kept.
SELECT 'kaggle_fraud' AS data_source, source_key, CAST("Time" AS DOUBLE) AS transaction_time,
       CAST("Amount" AS DOUBLE) AS transaction_amount, CAST("Class" AS INTEGER) AS is_fraud
FROM card_feed
UNION ALL
SELECT 'bank_sim', source_key, CAST(step AS DOUBLE), CAST(amount AS DOUBLE), CAST("isFraud" AS INTEGER)
FROM bank_feed
