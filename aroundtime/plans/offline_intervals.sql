-- Offline intervals per device from the ONLINE/OFFLINE rows.
WITH r AS (
  SELECT * FROM connectivity_log
  WHERE device_id IS NOT NULL AND creation_time IS NOT NULL AND status IN ('ONLINE', 'OFFLINE')
), k AS (
  SELECT *, lag(status) OVER (PARTITION BY device_id ORDER BY creation_time, seq) AS prev,
         min(CASE WHEN status = 'ONLINE' THEN creation_time END)
           OVER (PARTITION BY device_id ORDER BY creation_time, seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nxt
  FROM r
)
SELECT device_id, creation_time AS offline_at, nxt AS online_at,
       (epoch_us(nxt) - epoch_us(creation_time)) / 60000000.0 AS minutes
FROM k WHERE status = 'OFFLINE' AND (prev IS NULL OR prev = 'ONLINE')
