-- Per device: rows, distinct times, first and last poll, largest and mean gap.
WITH t AS (
  SELECT device_id, creation_time, count(*) AS n FROM polls
  WHERE device_id IS NOT NULL AND creation_time IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT *, epoch_us(creation_time) - epoch_us(lag(creation_time) OVER (PARTITION BY device_id ORDER BY creation_time)) AS gap FROM t
)
SELECT device_id, CAST(sum(n) AS BIGINT) AS polls, CAST(count(*) AS BIGINT) AS distinct_times,
       min(creation_time) AS first_poll, max(creation_time) AS last_poll,
       max(gap) / 1000000.0 AS max_gap_seconds,
       CASE WHEN count(*) > 1 THEN ((epoch_us(max(creation_time)) - epoch_us(min(creation_time))) / 1000000.0) / (count(*) - 1) END AS mean_gap_seconds
FROM g GROUP BY device_id
