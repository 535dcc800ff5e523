-- Orders whose previous or next poll time is shared by several poll rows.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches
), n AS (
  SELECT o.order_id, o.device_id,
         max(p.creation_time) FILTER (WHERE p.creation_time <= o.order_creation_time) AS prev_poll_time,
         min(p.creation_time) FILTER (WHERE p.creation_time >= o.order_creation_time) AS next_poll_time
  FROM o JOIN polls p ON o.device_id IS NOT DISTINCT FROM p.device_id AND p.creation_time IS NOT NULL
  GROUP BY o.order_id, o.device_id
), t AS (
  SELECT n.order_id, n.prev_poll_time, n.next_poll_time,
         count(*) FILTER (WHERE p.creation_time = n.prev_poll_time) AS prev_ties,
         count(*) FILTER (WHERE p.creation_time = n.next_poll_time) AS next_ties
  FROM n JOIN polls p ON n.device_id IS NOT DISTINCT FROM p.device_id
  GROUP BY n.order_id, n.prev_poll_time, n.next_poll_time
)
SELECT order_id, prev_poll_time, CAST(prev_ties AS BIGINT) AS prev_ties, next_poll_time, CAST(next_ties AS BIGINT) AS next_ties,
       CAST(greatest(prev_ties, 1) * greatest(next_ties, 1) AS BIGINT) AS report_rows
FROM t WHERE prev_ties > 1 OR next_ties > 1
