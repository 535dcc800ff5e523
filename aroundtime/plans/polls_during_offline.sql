-- Polls made strictly inside each offline interval, by a range join.
WITH r AS (
  SELECT * FROM connectivity_log
  WHERE device_id IS NOT NULL AND creation_time IS NOT NULL AND status IN ('ONLINE', 'OFFLINE')
), k AS (
  SELECT *, lag(status) OVER (PARTITION BY device_id ORDER BY creation_time, seq) AS prev,
         min(CASE WHEN status = 'ONLINE' THEN creation_time END)
           OVER (PARTITION BY device_id ORDER BY creation_time, seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nxt
  FROM r
), i AS (
  SELECT device_id, creation_time AS offline_at, nxt AS online_at FROM k
  WHERE status = 'OFFLINE' AND (prev IS NULL OR prev = 'ONLINE') AND (nxt IS NULL OR nxt > creation_time)
)
SELECT i.device_id, offline_at, online_at, count(p.seq) AS polls,
       count(p.seq) FILTER (WHERE p.status_code <> 0) AS answered,
       max(p.creation_time) FILTER (WHERE p.status_code <> 0) AS last_answered_at
FROM i LEFT JOIN polls p
  ON p.device_id = i.device_id AND p.creation_time > offline_at AND (online_at IS NULL OR p.creation_time < online_at)
GROUP BY i.device_id, offline_at, online_at
