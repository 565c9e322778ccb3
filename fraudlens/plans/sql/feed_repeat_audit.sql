-- Rows, distinct rows, repeats and repeated keys of each raw extract.
SELECT 'card_feed' AS feed_table, (SELECT count(*) FROM card_feed) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM card_feed)) AS distinct_rows,
       (SELECT count(*) FROM card_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_feed)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT source_key FROM card_feed GROUP BY source_key HAVING count(*) > 1)) AS keys_repeated
UNION ALL
SELECT 'bank_feed', (SELECT count(*) FROM bank_feed),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_feed)),
       (SELECT count(*) FROM bank_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_feed)),
       (SELECT count(*) FROM (SELECT source_key FROM bank_feed GROUP BY source_key HAVING count(*) > 1))
