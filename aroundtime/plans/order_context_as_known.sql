-- The order context report from the rows received by the time of each order.
WITH o AS (
  SELECT DISTINCT * FROM dispatches
), a AS (
  SELECT order_id, device_id, order_creation_time FROM o
), pairs AS (
  SELECT a.order_id, epoch_us(p.creation_time) - epoch_us(a.order_creation_time) AS off,
         CAST(p.status_code AS VARCHAR) AS status_v, coalesce(p.error_code, 'WITHOUT_ERR') AS error_v
  FROM a JOIN polls p
    ON a.device_id IS NOT DISTINCT FROM p.device_id
   AND p.creation_time IS NOT NULL AND a.order_creation_time IS NOT NULL
   AND epoch_us(p.creation_time) - epoch_us(a.order_creation_time) BETWEEN -3600000000 AND 180000000
   AND p.received_at <= a.order_creation_time
), w(win, lo, hi) AS (
  VALUES ('3m_before', -180000000, 0), ('3m_after', 0, 180000000), ('1h_before', -3600000000, 0)
), pw AS (
  SELECT pairs.*, w.win FROM pairs JOIN w ON pairs.off BETWEEN w.lo AND w.hi
), tot AS (
  SELECT order_id,
         count(*) FILTER (WHERE win = '3m_before') AS b3,
         count(*) FILTER (WHERE win = '3m_after') AS a3,
         count(*) FILTER (WHERE win = '1h_before') AS b60
  FROM pw GROUP BY order_id
), sc AS (
  SELECT order_id, win || '_' || status_v AS k, count(*) AS n FROM pw WHERE status_v IS NOT NULL GROUP BY 1, 2
), skeys AS (
  SELECT DISTINCT k FROM sc
), smap AS (
  SELECT a.order_id, map_from_entries(list({'key': skeys.k, 'value': CAST(coalesce(sc.n, 0) AS BIGINT)} ORDER BY skeys.k)) AS status_counts
  FROM a CROSS JOIN skeys LEFT JOIN sc ON sc.order_id = a.order_id AND sc.k = skeys.k
  GROUP BY a.order_id
), ec AS (
  SELECT order_id, win || '_' || error_v AS k, count(*) AS n FROM pw GROUP BY 1, 2
), ekeys AS (
  SELECT DISTINCT k FROM ec
), emap AS (
  SELECT a.order_id, map_from_entries(list({'key': ekeys.k, 'value': CAST(coalesce(ec.n, 0) AS BIGINT)} ORDER BY ekeys.k)) AS error_counts
  FROM a CROSS JOIN ekeys LEFT JOIN ec ON ec.order_id = a.order_id AND ec.k = ekeys.k
  GROUP BY a.order_id
), near AS (
  SELECT a.order_id,
         max(p.creation_time) FILTER (WHERE p.creation_time <= a.order_creation_time) AS prev_poll_time,
         min(p.creation_time) FILTER (WHERE p.creation_time >= a.order_creation_time) AS next_poll_time
  FROM a JOIN polls p ON a.device_id IS NOT DISTINCT FROM p.device_id AND p.creation_time IS NOT NULL
   AND p.received_at <= a.order_creation_time
  GROUP BY a.order_id
), cand AS (
  SELECT a.order_id, c.creation_time, c.status,
         row_number() OVER (PARTITION BY a.order_id ORDER BY c.creation_time DESC, c.seq ASC) AS rn
  FROM a JOIN connectivity_log c
    ON a.device_id IS NOT DISTINCT FROM c.device_id
   AND c.creation_time IS NOT NULL AND c.creation_time <= a.order_creation_time
   AND c.received_at <= a.order_creation_time
), r AS (
  SELECT o.order_id, o.device_id, o.order_creation_time, o.channel, o.outcome, o.courier_note,
         CAST(coalesce(tot.b3, 0) AS BIGINT) AS polls_3m_before,
         CAST(coalesce(tot.a3, 0) AS BIGINT) AS polls_3m_after,
         CAST(coalesce(tot.b60, 0) AS BIGINT) AS polls_1h_before,
         coalesce(smap.status_counts, CAST(MAP {} AS MAP(VARCHAR, BIGINT))) AS status_counts,
         coalesce(emap.error_counts, CAST(MAP {} AS MAP(VARCHAR, BIGINT))) AS error_counts,
         near.prev_poll_time, near.next_poll_time,
         cand.creation_time AS connectivity_time,
         coalesce(cand.status, 'UNKNOWN') AS connectivity_status
  FROM o
  LEFT JOIN tot ON o.order_id = tot.order_id
  LEFT JOIN smap ON o.order_id = smap.order_id
  LEFT JOIN emap ON o.order_id = emap.order_id
  LEFT JOIN near ON o.order_id = near.order_id
  LEFT JOIN cand ON o.order_id = cand.order_id AND cand.rn = 1
)
SELECT * FROM r
