-- Consecutive status pairs per device, exact copies once.
WITH r AS (
  SELECT DISTINCT * FROM connectivity_log WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
), k AS (
  SELECT device_id, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS rn
  FROM r WINDOW w AS (PARTITION BY device_id ORDER BY creation_time, seq)
)
SELECT device_id, from_status, to_status, CAST(count(*) AS BIGINT) AS transitions FROM k WHERE rn > 1 GROUP BY 1, 2, 3
