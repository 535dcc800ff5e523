-- Orders whose device never polls, and whether it logs any status.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches
)
SELECT o.order_id, o.device_id, o.order_creation_time,
       EXISTS (SELECT 1 FROM connectivity_log c WHERE c.device_id IS NOT DISTINCT FROM o.device_id) AS has_status
FROM o
WHERE NOT EXISTS (SELECT 1 FROM polls p WHERE p.device_id IS NOT DISTINCT FROM o.device_id)
