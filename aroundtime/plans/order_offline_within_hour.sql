-- Orders whose device logged OFFLINE within the hour after the order.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches
)
SELECT o.order_id, count(c.creation_time) > 0 AS went_offline, min(c.creation_time) AS first_offline_at
FROM o LEFT JOIN connectivity_log c
  ON o.device_id IS NOT DISTINCT FROM c.device_id AND c.status = 'OFFLINE'
 AND c.creation_time BETWEEN o.order_creation_time AND o.order_creation_time + INTERVAL 60 MINUTE
GROUP BY o.order_id
