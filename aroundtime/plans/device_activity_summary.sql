-- One profile row per device across orders, polls and status rows.
WITH o AS (
  SELECT device_id, count(DISTINCT order_id) AS orders FROM dispatches WHERE device_id IS NOT NULL GROUP BY 1
), p AS (
  SELECT device_id, count(*) AS polls, count(error_code) AS error_polls,
         min(creation_time) AS first_poll, max(creation_time) AS last_poll
  FROM polls WHERE device_id IS NOT NULL GROUP BY 1
), c AS (
  SELECT device_id, count(*) AS status_rows FROM connectivity_log WHERE device_id IS NOT NULL GROUP BY 1
), l AS (
  SELECT device_id, status AS last_status FROM (
    SELECT device_id, status, row_number() OVER (PARTITION BY device_id ORDER BY creation_time DESC, seq ASC) AS rn
    FROM connectivity_log WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
  ) WHERE rn = 1
), d AS (
  SELECT device_id FROM o UNION SELECT device_id FROM p UNION SELECT device_id FROM c
)
SELECT d.device_id, CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(polls, 0) AS BIGINT) AS polls,
       CAST(coalesce(error_polls, 0) AS BIGINT) AS error_polls, first_poll, last_poll,
       CAST(coalesce(status_rows, 0) AS BIGINT) AS status_rows, last_status
FROM d LEFT JOIN o USING (device_id) LEFT JOIN p USING (device_id) LEFT JOIN c USING (device_id) LEFT JOIN l USING (device_id)
