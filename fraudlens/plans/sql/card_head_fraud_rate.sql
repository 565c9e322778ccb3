-- Fraud rate over the first 50,000 card rows in source-key order.
WITH h AS (SELECT "Class" FROM card_feed ORDER BY source_key LIMIT 50000)
SELECT count(*) AS n, count(*) FILTER (WHERE "Class" = 1) AS fraud_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(*) FILTER (WHERE "Class" = 1) / count(*) END AS fraud_rate_pct
FROM h
