-- Orders whose latest status time is shared by several status rows.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatches
), l AS (
  SELECT o.order_id, o.device_id, max(c.creation_time) AS t
  FROM o JOIN connectivity_log c
    ON o.device_id IS NOT DISTINCT FROM c.device_id AND c.creation_time <= o.order_creation_time
  GROUP BY o.order_id, o.device_id
), tied AS (
  SELECT l.order_id, l.t, c.status, c.seq,
         row_number() OVER (PARTITION BY l.order_id ORDER BY c.seq) AS rn,
         count(*) OVER (PARTITION BY l.order_id) AS tied_rows
  FROM l JOIN connectivity_log c ON l.device_id IS NOT DISTINCT FROM c.device_id AND c.creation_time = l.t
)
SELECT order_id, t AS connectivity_time, CAST(max(tied_rows) AS BIGINT) AS tied_rows,
       CAST(count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_statuses,
       max(status) FILTER (WHERE rn = 1) AS chosen_status
FROM tied GROUP BY order_id, t HAVING max(tied_rows) > 1
