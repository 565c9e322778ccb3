-- Largest distance between a day's distribution of amounts and that of the seven days before.
WITH rows AS (
    SELECT data_source, CAST(processed_timestamp AS DATE) AS day, nullif(transaction_amount, 'nan'::DOUBLE) AS amount
    FROM txn_detail
), days AS (
    SELECT DISTINCT data_source, day FROM rows
), compared AS (
    SELECT d.data_source, d.day, r.amount, r.day = d.day AS own
    FROM days d JOIN rows r ON r.data_source IS NOT DISTINCT FROM d.data_source AND r.day BETWEEN d.day - 7 AND d.day
    WHERE r.amount IS NOT NULL
), shares AS (
    SELECT data_source, day, abs(
        count(*) FILTER (own) OVER up_to / nullif(count(*) FILTER (own) OVER every, 0)
        - count(*) FILTER (NOT own) OVER up_to / nullif(count(*) FILTER (NOT own) OVER every, 0)) AS apart
    FROM compared
    WINDOW every AS (PARTITION BY data_source, day), up_to AS (PARTITION BY data_source, day ORDER BY amount)
)
SELECT d.data_source, d.day AS processed_date,
       (SELECT count(*) FROM compared c WHERE c.own AND c.day = d.day AND c.data_source IS NOT DISTINCT FROM d.data_source) AS n,
       (SELECT count(*) FROM compared c WHERE NOT c.own AND c.day = d.day AND c.data_source IS NOT DISTINCT FROM d.data_source) AS baseline_n,
       (SELECT max(apart) FROM shares s WHERE s.day = d.day AND s.data_source IS NOT DISTINCT FROM d.data_source) AS ks_distance
FROM days d
