-- Orders paired with their device's polls from 1 h before to 3 min after.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches
)
SELECT o.order_id, p.seq, p.creation_time, p.status_code, p.error_code,
       (epoch_us(p.creation_time) - epoch_us(o.order_creation_time)) / 60000000.0 AS offset_minutes
FROM o JOIN polls p
  ON o.device_id IS NOT DISTINCT FROM p.device_id
WHERE epoch_us(p.creation_time) - epoch_us(o.order_creation_time) BETWEEN -3600000000 AND 180000000
