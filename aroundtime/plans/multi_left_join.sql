-- Orders with window counts, nearest polls and latest status attached.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches
), pairs AS (
  SELECT o.order_id, epoch_us(p.creation_time) - epoch_us(o.order_creation_time) AS off
  FROM o JOIN polls p
    ON o.device_id IS NOT DISTINCT FROM p.device_id
   AND p.creation_time IS NOT NULL AND o.order_creation_time IS NOT NULL
), counts AS (
  SELECT o.order_id,
         CAST(count(pairs.off) FILTER (WHERE pairs.off BETWEEN -180000000 AND 0) AS BIGINT) AS polls_3m_before,
         CAST(count(pairs.off) FILTER (WHERE pairs.off BETWEEN 0 AND 180000000) AS BIGINT) AS polls_3m_after,
         CAST(count(pairs.off) FILTER (WHERE pairs.off BETWEEN -3600000000 AND 0) AS BIGINT) AS polls_1h_before
  FROM o LEFT JOIN pairs ON o.order_id = pairs.order_id
  GROUP BY o.order_id
), near AS (
  SELECT o.order_id,
         max(p.creation_time) FILTER (WHERE p.creation_time <= o.order_creation_time) AS prev_poll_time,
         min(p.creation_time) FILTER (WHERE p.creation_time >= o.order_creation_time) AS next_poll_time
  FROM o JOIN polls p ON o.device_id IS NOT DISTINCT FROM p.device_id AND p.creation_time IS NOT NULL
  WHERE o.order_creation_time IS NOT NULL
  GROUP BY o.order_id
), cand AS (
  SELECT o.order_id, c.creation_time, c.status,
         row_number() OVER (PARTITION BY o.order_id ORDER BY c.creation_time DESC, c.seq ASC) AS rn
  FROM o JOIN connectivity_log c
    ON o.device_id IS NOT DISTINCT FROM c.device_id
   AND c.creation_time IS NOT NULL AND c.creation_time <= o.order_creation_time
)
SELECT o.order_id, counts.polls_3m_before, counts.polls_3m_after, counts.polls_1h_before,
       near.prev_poll_time, near.next_poll_time,
       cand.creation_time AS connectivity_time, cand.status AS connectivity_status
FROM o
LEFT JOIN counts ON o.order_id = counts.order_id
LEFT JOIN near ON o.order_id = near.order_id
LEFT JOIN cand ON o.order_id = cand.order_id AND cand.rn = 1
