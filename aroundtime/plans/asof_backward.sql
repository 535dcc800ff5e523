-- Latest poll time at or before each order.
WITH o AS (SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches)
SELECT o.order_id, max(p.creation_time) FILTER (WHERE p.creation_time <= o.order_creation_time) AS prev_poll_time
FROM o LEFT JOIN polls p ON o.device_id IS NOT DISTINCT FROM p.device_id AND p.creation_time IS NOT NULL GROUP BY o.order_id
