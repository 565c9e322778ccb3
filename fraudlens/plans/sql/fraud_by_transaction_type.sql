-- Bank rows, fraud count and rate and amount per trimmed, upper-cased type.
SELECT upper(trim(type)) AS transaction_type, count(*) AS n,
       count(*) FILTER (WHERE "isFraud" = 1) AS fraud_count,
       100.0::DOUBLE * count(*) FILTER (WHERE "isFraud" = 1) / count(*) AS fraud_rate_pct,
       sum(amount) AS total_amount
FROM bank_feed
GROUP BY 1
