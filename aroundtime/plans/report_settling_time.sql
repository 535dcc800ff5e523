-- When the last row behind each order's report values was received, from all pairs.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time AS ordered FROM dispatches
), p AS (
  SELECT order_id, ordered, creation_time AS t, received_at AS r
  FROM o JOIN polls ON o.device_id IS NOT DISTINCT FROM polls.device_id AND creation_time IS NOT NULL AND ordered IS NOT NULL
), c AS (
  SELECT order_id, max(r) FILTER (WHERE t BETWEEN ordered - INTERVAL 60 MINUTE AND ordered + INTERVAL 3 MINUTE) AS counts_settled_at,
         max(t) FILTER (WHERE t <= ordered) AS prev, min(t) FILTER (WHERE t >= ordered) AS next
  FROM p GROUP BY order_id
), n AS (
  SELECT order_id, min(r) FILTER (WHERE t = prev) AS a, min(r) FILTER (WHERE t = next) AS b
  FROM p JOIN c USING (order_id) GROUP BY order_id
), s AS (
  SELECT order_id, received_at AS status_settled_at,
         row_number() OVER (PARTITION BY order_id ORDER BY creation_time DESC, seq) AS place
  FROM o JOIN connectivity_log l ON o.device_id IS NOT DISTINCT FROM l.device_id AND creation_time <= ordered
)
SELECT order_id, counts_settled_at, greatest(a, b) AS nearest_settled_at, status_settled_at,
       greatest(counts_settled_at, a, b, status_settled_at) AS settled_at,
       (epoch_us(greatest(counts_settled_at, a, b, status_settled_at)) - epoch_us(ordered)) / 6e7 AS wait_minutes
FROM o LEFT JOIN c USING (order_id) LEFT JOIN n USING (order_id)
LEFT JOIN (SELECT * FROM s WHERE place = 1) USING (order_id)
