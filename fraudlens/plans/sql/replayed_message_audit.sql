-- Payloads published more than once, compared byte for byte.
SELECT decode(value) AS payload, count(*) AS copies,
       min(publish_ts) AS first_publish_ts, max(publish_ts) AS last_publish_ts
FROM message_log
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) > 1
