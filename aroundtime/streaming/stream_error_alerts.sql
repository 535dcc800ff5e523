-- Device five-minute windows with ten or more polls, at least half failed.
WITH w AS (
  SELECT device_id, time_bucket(INTERVAL 5 MINUTE, creation_time) AS window_start,
         count(*) AS polls, count(error_code) AS errors
  FROM polls WHERE device_id IS NOT NULL AND creation_time IS NOT NULL GROUP BY 1, 2
)
SELECT device_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       CAST(polls AS BIGINT) AS polls, CAST(errors AS BIGINT) AS errors
FROM w WHERE polls >= 10 AND errors * 2 >= polls
