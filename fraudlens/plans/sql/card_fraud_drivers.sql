WITH labelled AS (
  SELECT DISTINCT ON (source_key) * FROM card_feed WHERE Class IS NOT NULL
), measured AS (
  SELECT column_name, CASE WHEN Class = 1 THEN 1 ELSE 0 END AS fraud, value
  FROM (UNPIVOT (SELECT * EXCLUDE (source_key) FROM labelled)
        ON COLUMNS(* EXCLUDE (Class)) INTO NAME column_name VALUE value)
  WHERE NOT isnan(value)
)
SELECT column_name, count(*) AS n, avg(value) FILTER (fraud = 1) AS fraud_mean,
       avg(value) FILTER (fraud = 0) AS other_mean,
       CASE WHEN min(value) < max(value) AND min(fraud) < max(fraud) THEN corr(value, fraud) END AS correlation
FROM measured GROUP BY column_name
