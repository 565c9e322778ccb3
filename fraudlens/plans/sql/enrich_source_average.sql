-- Each row's source mean amount and its amount-to-mean ratio.
SELECT t.id, a.avg_amount_by_source,
       CASE WHEN a.avg_amount_by_source = 0 THEN NULL
            ELSE t.transaction_amount / a.avg_amount_by_source END AS amount_to_avg_ratio
FROM txn_detail t
JOIN (SELECT data_source, avg(transaction_amount) AS avg_amount_by_source
      FROM txn_detail GROUP BY data_source) a
  ON t.data_source IS NOT DISTINCT FROM a.data_source
