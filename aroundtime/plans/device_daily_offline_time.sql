-- Offline minutes per device and day from closed offline intervals.
WITH r AS (
  SELECT * FROM connectivity_log
  WHERE device_id IS NOT NULL AND creation_time IS NOT NULL AND status IN ('ONLINE', 'OFFLINE')
), k AS (
  SELECT *, lag(status) OVER (PARTITION BY device_id ORDER BY creation_time, seq) AS prev,
         min(CASE WHEN status = 'ONLINE' THEN creation_time END)
           OVER (PARTITION BY device_id ORDER BY creation_time, seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nxt
  FROM r
), iv AS (
  SELECT device_id, creation_time AS offline_at, nxt AS online_at FROM k
  WHERE status = 'OFFLINE' AND (prev IS NULL OR prev = 'ONLINE') AND nxt IS NOT NULL
), d AS (
  SELECT device_id, offline_at, online_at,
         CAST(unnest(generate_series(CAST(offline_at AS DATE), CAST(online_at AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM iv
), p AS (
  SELECT device_id, day,
         epoch_us(least(online_at, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)) - epoch_us(greatest(offline_at, CAST(day AS TIMESTAMP))) AS us
  FROM d
)
SELECT device_id, day, CAST(sum(us) AS DOUBLE) / 60000000.0 AS offline_minutes, CAST(count(*) AS BIGINT) AS intervals
FROM p WHERE us > 0 GROUP BY 1, 2
