-- Both whole extracts through the message format: absent fields default to 0.
WITH t AS (
    SELECT coalesce("Class", 0) AS is_fraud, 'kaggle_fraud' AS data_source,
           coalesce("Amount", 0.0::DOUBLE) AS transaction_amount
    FROM card_feed
    UNION ALL
    SELECT coalesce("isFraud", 0), 'bank_sim', coalesce(amount, 0.0::DOUBLE) FROM bank_feed
)
SELECT is_fraud, data_source, count(*) AS transaction_count, sum(transaction_amount) AS total_amount,
       sum(transaction_amount) / count(*) AS avg_amount,
       min(transaction_amount) AS min_amount, max(transaction_amount) AS max_amount
FROM t
GROUP BY is_fraud, data_source
