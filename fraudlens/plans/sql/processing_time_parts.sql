-- UTC hour and day of month of each stored row's processing time.
SELECT id,
       CAST(hour(timezone('UTC', processed_timestamp)) AS INTEGER) AS processed_hour,
       CAST(day(timezone('UTC', processed_timestamp)) AS INTEGER) AS processed_day
FROM txn_detail
