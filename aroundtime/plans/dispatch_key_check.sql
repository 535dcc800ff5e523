-- Order ids on more than one row, with the number of distinct rows.
WITH w AS (
  SELECT order_id, count(*) AS n FROM dispatches
  GROUP BY order_id, device_id, order_creation_time, channel, outcome, courier_note
)
SELECT order_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS variants FROM w GROUP BY order_id HAVING sum(n) > 1
