-- Sessions per device: distinct poll times cut at gaps above ten minutes.
WITH t AS (
  SELECT device_id, creation_time, count(*) AS n, count(error_code) AS e FROM polls
  WHERE device_id IS NOT NULL AND creation_time IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT *, CASE WHEN lag(creation_time) OVER w IS NULL
                   OR epoch_us(creation_time) - epoch_us(lag(creation_time) OVER w) > 600000000 THEN 1 ELSE 0 END AS st
  FROM t WINDOW w AS (PARTITION BY device_id ORDER BY creation_time)
), k AS (
  SELECT *, sum(st) OVER (PARTITION BY device_id ORDER BY creation_time ROWS UNBOUNDED PRECEDING) AS sid FROM s
)
SELECT device_id, min(creation_time) AS session_start, max(creation_time) AS session_end,
       CAST(sum(n) AS BIGINT) AS polls, CAST(sum(e) AS BIGINT) AS error_polls
FROM k GROUP BY device_id, sid
