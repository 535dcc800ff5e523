-- The report's map keys per day, with the first day of each.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches
), pairs AS (
  SELECT CAST(o.order_creation_time AS DATE) AS day,
         epoch_us(p.creation_time) - epoch_us(o.order_creation_time) AS off,
         CAST(p.status_code AS VARCHAR) AS status_v, coalesce(p.error_code, 'WITHOUT_ERR') AS error_v
  FROM o JOIN polls p ON o.device_id IS NOT DISTINCT FROM p.device_id
), w(win, lo, hi) AS (
  VALUES ('3m_before', -180000000, 0), ('3m_after', 0, 180000000), ('1h_before', -3600000000, 0)
), e AS (
  SELECT day, win, 'status' AS family, status_v AS value FROM pairs JOIN w ON off BETWEEN lo AND hi WHERE status_v IS NOT NULL
  UNION ALL
  SELECT day, win, 'error' AS family, error_v AS value FROM pairs JOIN w ON off BETWEEN lo AND hi
), d AS (
  SELECT day, win, family, value, count(*) AS pairs FROM e GROUP BY ALL
), f AS (
  SELECT *, min(day) OVER (PARTITION BY win, family, value) AS first_day FROM d
)
SELECT day, win AS "window", family, value, family || '_' || win || '_' || value AS column_name, pairs, first_day,
       day = first_day AS is_new
FROM f
