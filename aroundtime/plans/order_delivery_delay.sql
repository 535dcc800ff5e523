-- First valid acknowledgement of each order, with the polls and offline time until then.
WITH outages AS (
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
), o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches
), d AS (
  SELECT o.order_id, o.device_id, o.order_creation_time AS b, min(a.acked_at) AS e
  FROM o LEFT JOIN dispatch_acks a
    ON a.order_id = o.order_id AND a.device_id IS NOT DISTINCT FROM o.device_id
   AND o.order_creation_time <= a.acked_at AND a.acked_at <= a.received_at
  GROUP BY ALL
), w AS (
  SELECT d.order_id, count(*) AS n, count(p.error_code) AS failed
  FROM d JOIN polls p ON p.device_id IS NOT DISTINCT FROM d.device_id AND p.creation_time BETWEEN d.b AND d.e GROUP BY 1
), f AS (
  SELECT d.order_id, sum(epoch_us(least(d.e, coalesce(x.online_at, d.e))) - epoch_us(greatest(d.b, x.offline_at))) / 1e6 AS seconds
  FROM d JOIN outages x ON x.device_id = d.device_id AND x.offline_at < d.e AND (x.online_at IS NULL OR x.online_at > d.b) GROUP BY 1
)
SELECT d.order_id, d.device_id, d.e AS delivered_at, (epoch_us(d.e) - epoch_us(d.b)) / 1e6 AS delay_seconds,
       CASE WHEN d.e IS NOT NULL THEN coalesce(w.n, 0) END AS polls_waiting,
       CASE WHEN d.e IS NOT NULL THEN coalesce(w.failed, 0) END AS failed_waiting,
       CASE WHEN d.e IS NOT NULL THEN coalesce(f.seconds, 0) END AS offline_seconds
FROM d LEFT JOIN w ON w.order_id = d.order_id LEFT JOIN f ON f.order_id = d.order_id
