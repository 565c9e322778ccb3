-- NULLs per column of each raw extract; NaN is not NULL.
WITH c AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM card_feed) ON COLUMNS(*)
    INTO NAME column_name VALUE null_count
), b AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM bank_feed) ON COLUMNS(*)
    INTO NAME column_name VALUE null_count
)
SELECT 'card_feed' AS feed_table, column_name, (SELECT count(*) FROM card_feed) AS rows, null_count FROM c
UNION ALL
SELECT 'bank_feed', column_name, (SELECT count(*) FROM bank_feed), null_count FROM b
