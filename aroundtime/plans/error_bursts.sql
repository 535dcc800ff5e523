-- Runs of at least three consecutive failed polls per device.
WITH r AS (
  SELECT DISTINCT * FROM polls WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
), k AS (
  SELECT *, sum(CASE WHEN error_code IS NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY creation_time, seq ROWS UNBOUNDED PRECEDING) AS g
  FROM r
)
SELECT device_id, min(creation_time) AS burst_start, max(creation_time) AS burst_end,
       CAST(count(*) AS BIGINT) AS polls, list_sort(list_distinct(list(error_code))) AS codes
FROM k WHERE error_code IS NOT NULL GROUP BY device_id, g HAVING count(*) >= 3
