-- Distinct devices per hour, and those with an error.
SELECT date_trunc('hour', creation_time) AS hour, CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
       CAST(count(DISTINCT device_id) FILTER (WHERE error_code IS NOT NULL) AS BIGINT) AS error_devices
FROM polls WHERE device_id IS NOT NULL AND creation_time IS NOT NULL GROUP BY 1
