-- Fraud rate of each feed over every row, labelled or not.
SELECT 'kaggle_fraud' AS data_source, count(*) AS n, count(*) FILTER (WHERE "Class" = 1) AS fraud_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(*) FILTER (WHERE "Class" = 1) / count(*) END AS fraud_rate_pct
FROM card_feed
UNION ALL
SELECT 'bank_sim', count(*), count(*) FILTER (WHERE "isFraud" = 1),
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(*) FILTER (WHERE "isFraud" = 1) / count(*) END
FROM bank_feed
