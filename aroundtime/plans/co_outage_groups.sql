-- Connected components of devices sharing at least three OFFLINE minutes.
WITH RECURSIVE ev AS (
  SELECT DISTINCT device_id, date_trunc('minute', creation_time) AS m FROM connectivity_log
  WHERE device_id IS NOT NULL AND creation_time IS NOT NULL AND status = 'OFFLINE'
), e AS (
  SELECT a.device_id AS src, b.device_id AS dst FROM ev a JOIN ev b ON a.m = b.m AND a.device_id < b.device_id
  GROUP BY 1, 2 HAVING count(*) >= 3
), u AS (
  SELECT src, dst FROM e UNION SELECT dst, src FROM e
), cc(v, label) AS (
  SELECT src, src FROM u
  UNION
  SELECT u.dst, cc.label FROM cc JOIN u ON cc.v = u.src
), g AS (
  SELECT v, min(label) AS group_id FROM cc GROUP BY v
)
SELECT v AS device_id, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM g
