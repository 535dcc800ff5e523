-- Status at order time and the start of its unbroken run in the history.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches
), h AS (
  SELECT device_id, creation_time, seq, status,
         CASE WHEN row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS st
  FROM connectivity_log WHERE creation_time IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY creation_time, seq)
), h2 AS (
  SELECT *, sum(st) OVER (PARTITION BY device_id ORDER BY creation_time, seq ROWS UNBOUNDED PRECEDING) AS rid FROM h
), h3 AS (
  SELECT *, min(creation_time) OVER (PARTITION BY device_id, rid) AS run_start FROM h2
), cand AS (
  SELECT o.order_id, h3.status, h3.run_start,
         row_number() OVER (PARTITION BY o.order_id ORDER BY h3.creation_time DESC, h3.seq ASC) AS rn
  FROM o JOIN h3 ON o.device_id IS NOT DISTINCT FROM h3.device_id
   AND h3.creation_time <= o.order_creation_time
)
SELECT o.order_id, coalesce(cand.status, 'UNKNOWN') AS connectivity_status, cand.run_start AS changed_at
FROM o LEFT JOIN cand ON o.order_id = cand.order_id AND cand.rn = 1
