-- Polls of each order's device in the three report windows, all pairs.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches
), pairs AS (
  SELECT o.order_id, epoch_us(p.creation_time) - epoch_us(o.order_creation_time) AS off
  FROM o JOIN polls p
    ON o.device_id IS NOT DISTINCT FROM p.device_id
   AND p.creation_time IS NOT NULL AND o.order_creation_time IS NOT NULL
)
SELECT o.order_id,
       CAST(count(pairs.off) FILTER (WHERE pairs.off BETWEEN -180000000 AND 0) AS BIGINT) AS polls_3m_before,
       CAST(count(pairs.off) FILTER (WHERE pairs.off BETWEEN 0 AND 180000000) AS BIGINT) AS polls_3m_after,
       CAST(count(pairs.off) FILTER (WHERE pairs.off BETWEEN -3600000000 AND 0) AS BIGINT) AS polls_1h_before
FROM o LEFT JOIN pairs ON o.order_id = pairs.order_id
GROUP BY o.order_id
