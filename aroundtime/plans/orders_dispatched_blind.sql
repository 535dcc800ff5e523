-- Orders with no poll from 1 h before to 3 min after, on a device that polls.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches
), a AS (
  SELECT o.order_id, o.device_id,
         count(*) FILTER (WHERE epoch_us(p.creation_time) - epoch_us(o.order_creation_time) BETWEEN -3600000000 AND 180000000) AS near,
         max(p.creation_time) FILTER (WHERE p.creation_time <= o.order_creation_time) AS prev_poll_time,
         min(p.creation_time) FILTER (WHERE p.creation_time >= o.order_creation_time) AS next_poll_time
  FROM o JOIN polls p
    ON o.device_id IS NOT DISTINCT FROM p.device_id AND p.creation_time IS NOT NULL
  GROUP BY o.order_id, o.device_id
)
SELECT order_id, device_id, prev_poll_time, next_poll_time,
       (epoch_us(next_poll_time) - epoch_us(prev_poll_time)) / 60000000.0 AS silence_minutes
FROM a WHERE near = 0 AND (prev_poll_time IS NOT NULL OR next_poll_time IS NOT NULL)
