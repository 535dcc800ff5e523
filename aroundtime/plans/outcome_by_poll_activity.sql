-- Missed-order rate by polls in the 3 minutes before the order.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time, outcome FROM dispatches
), c AS (
  SELECT o.order_id, o.outcome,
         count(p.creation_time) FILTER (WHERE epoch_us(p.creation_time) - epoch_us(o.order_creation_time) BETWEEN -180000000 AND 0) AS n
  FROM o LEFT JOIN polls p
    ON o.device_id IS NOT DISTINCT FROM p.device_id
   AND p.creation_time IS NOT NULL AND o.order_creation_time IS NOT NULL
  GROUP BY o.order_id, o.outcome
), b AS (
  SELECT *, CASE WHEN n = 0 THEN '0' WHEN n <= 2 THEN '1-2' WHEN n <= 9 THEN '3-9' ELSE '10+' END AS band FROM c
)
SELECT band, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(outcome) AS BIGINT) AS labeled,
       CAST(count(*) FILTER (WHERE outcome = 'MISSED') AS BIGINT) AS missed,
       CASE WHEN count(outcome) > 0 THEN (count(*) FILTER (WHERE outcome = 'MISSED')) / count(outcome) END AS missed_rate
FROM b GROUP BY band
