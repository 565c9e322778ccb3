-- Row count, column count and column names of each registered feed.
WITH cols AS (
    SELECT table_name, count(*) AS column_count, list(column_name ORDER BY ordinal_position) AS column_names
    FROM information_schema.columns WHERE table_name IN ('card_feed', 'bank_feed') GROUP BY table_name
), n AS (
    SELECT 'card_feed' AS feed_table, count(*) AS row_count FROM card_feed
    UNION ALL SELECT 'bank_feed', count(*) FROM bank_feed
)
SELECT r.feed_table, r.data_source, n.row_count, CAST(c.column_count AS INTEGER) AS column_count, c.column_names
FROM feed_registry r JOIN n ON n.feed_table = r.feed_table JOIN cols c ON c.table_name = r.feed_table
