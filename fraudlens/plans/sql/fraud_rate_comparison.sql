-- Fraud rate per source beside the rate pooled over every row.
SELECT data_source, false AS is_combined,
       100.0::DOUBLE * count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate_pct
FROM txn_detail GROUP BY data_source
UNION ALL
SELECT NULL, true,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(*) FILTER (WHERE is_fraud = 1) / count(*) END
FROM txn_detail
