-- Failed polls per ordered-to device, 0 when none.
WITH d AS (SELECT DISTINCT device_id FROM dispatches WHERE device_id IS NOT NULL),
f AS (SELECT device_id, count(*) AS n FROM polls WHERE error_code IS NOT NULL GROUP BY 1)
SELECT d.device_id, CAST(coalesce(f.n, 0) AS BIGINT) AS error_polls FROM d LEFT JOIN f USING (device_id)
