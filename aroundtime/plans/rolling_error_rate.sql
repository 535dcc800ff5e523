-- For every poll, the device's polls and errors in the trailing ten minutes.
SELECT seq, device_id, creation_time, count(*) OVER w AS polls_10m, count(error_code) OVER w AS errors_10m,
       CAST(count(error_code) OVER w AS DOUBLE) / count(*) OVER w AS error_rate
FROM polls WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
WINDOW w AS (PARTITION BY device_id ORDER BY creation_time RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW)
