-- Orders per connectivity status at order time and outcome.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time, outcome FROM dispatches
), cand AS (
  SELECT o.order_id, c.status,
         row_number() OVER (PARTITION BY o.order_id ORDER BY c.creation_time DESC, c.seq ASC) AS rn
  FROM o JOIN connectivity_log c
    ON o.device_id IS NOT DISTINCT FROM c.device_id
   AND c.creation_time IS NOT NULL AND c.creation_time <= o.order_creation_time
)
SELECT coalesce(cand.status, 'UNKNOWN') AS connectivity_status, o.outcome, CAST(count(*) AS BIGINT) AS orders
FROM o LEFT JOIN cand ON o.order_id = cand.order_id AND cand.rn = 1
GROUP BY 1, 2
