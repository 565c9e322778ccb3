-- Rows per source and their share of all rows, most frequent first.
SELECT data_source, count(*) AS n,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM txn_detail
GROUP BY data_source
ORDER BY n DESC, data_source ASC NULLS LAST
