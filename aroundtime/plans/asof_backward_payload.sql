-- Latest status row at or before each order, status as logged.
WITH o AS (SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches), cand AS (
  SELECT o.order_id, c.creation_time, c.status,
         row_number() OVER (PARTITION BY o.order_id ORDER BY c.creation_time DESC, c.seq ASC) AS rn
  FROM o JOIN connectivity_log c ON o.device_id IS NOT DISTINCT FROM c.device_id
   AND c.creation_time IS NOT NULL AND c.creation_time <= o.order_creation_time)
SELECT o.order_id, cand.creation_time AS status_time, cand.status FROM o LEFT JOIN cand ON o.order_id = cand.order_id AND cand.rn = 1
