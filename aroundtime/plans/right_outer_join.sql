-- Status rows of each order's device, orders without any kept.
WITH o AS (SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches)
SELECT c.seq, c.device_id AS device_id_x, c.creation_time, c.status, o.order_id, o.device_id AS device_id_y, o.order_creation_time
FROM connectivity_log c RIGHT JOIN o ON o.device_id IS NOT DISTINCT FROM c.device_id
