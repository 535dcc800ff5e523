-- Hours in which a device's status changed more than 3 times within 60 minutes.
WITH r AS (
  SELECT DISTINCT device_id, creation_time, seq, status FROM connectivity_log
  WHERE device_id IS NOT NULL AND creation_time IS NOT NULL AND status IN ('ONLINE', 'OFFLINE')
), k AS (
  SELECT *, lag(status) OVER (PARTITION BY device_id ORDER BY creation_time, seq) AS prev FROM r
), c AS (
  SELECT a.device_id, a.seq, a.creation_time, count(*) AS n
  FROM k a JOIN k b ON a.device_id = b.device_id AND b.prev <> b.status
   AND b.creation_time BETWEEN a.creation_time - INTERVAL 60 MINUTE AND a.creation_time
  WHERE a.prev <> a.status
  GROUP BY ALL
)
SELECT device_id, date_trunc('hour', creation_time) AS hour, max(n) AS max_changes, min(creation_time) AS first_at
FROM c WHERE n > 3 GROUP BY ALL
