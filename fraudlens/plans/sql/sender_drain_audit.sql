-- Bank rows that empty the sender's account, per normalised type and label.
SELECT upper(trim(type)) AS transaction_type, "isFraud" AS is_fraud, count(*) AS n,
       count(*) FILTER (WHERE abs(amount - "oldbalanceOrg") <= 0.005 AND "newbalanceOrig" = 0 AND amount > 0)
         AS drained,
       100.0::DOUBLE * count(*) FILTER (WHERE abs(amount - "oldbalanceOrg") <= 0.005 AND "newbalanceOrig" = 0
                                         AND amount > 0) / count(*) AS drained_pct
FROM bank_feed
GROUP BY 1, 2
