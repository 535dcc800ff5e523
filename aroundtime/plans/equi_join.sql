-- Orders joined with their device's status rows.
WITH o AS (SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches)
SELECT o.order_id, o.device_id AS device_id_x, o.order_creation_time, c.device_id AS device_id_y, c.creation_time, c.status
FROM o JOIN connectivity_log c ON o.device_id IS NOT DISTINCT FROM c.device_id
