-- Spans of each device between the points where it starts or stops polling or being offline.
WITH sessions AS (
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
), outages AS (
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
), spells AS (
  SELECT device_id, 'polling' AS flag, session_start AS b, session_end AS e FROM sessions WHERE session_start < session_end
  UNION ALL
  SELECT device_id, 'offline', offline_at, coalesce(online_at, 'infinity'::TIMESTAMP) FROM outages
  WHERE online_at IS NULL OR offline_at < online_at
), points AS (
  SELECT device_id, b AS x FROM spells UNION SELECT device_id, e FROM spells
), pieces AS (
  SELECT device_id, x, lead(x) OVER (PARTITION BY device_id ORDER BY x) AS nxt FROM points
), flagged AS (
  SELECT p.device_id, p.x, p.nxt,
         coalesce(bool_or(s.flag = 'polling'), false) AS polling, coalesce(bool_or(s.flag = 'offline'), false) AS offline
  FROM pieces p LEFT JOIN spells s ON s.device_id = p.device_id AND s.b <= p.x AND p.x < s.e
  WHERE p.nxt IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT *, polling IS DISTINCT FROM lag(polling) OVER w OR offline IS DISTINCT FROM lag(offline) OVER w AS cut
  FROM flagged WINDOW w AS (PARTITION BY device_id ORDER BY x)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE cut) OVER (PARTITION BY device_id ORDER BY x) AS run FROM runs
), spans AS (
  SELECT device_id, min(x) AS from_time, max(nxt) AS until, polling, offline FROM numbered GROUP BY device_id, run, polling, offline
)
SELECT s.device_id, s.from_time, CASE WHEN isfinite(s.until) THEN s.until END AS to_time, s.polling, s.offline,
       count(DISTINCT d.order_id) AS orders
FROM spans s LEFT JOIN dispatches d
  ON d.device_id = s.device_id AND d.order_creation_time >= s.from_time AND d.order_creation_time < s.until
GROUP BY ALL
