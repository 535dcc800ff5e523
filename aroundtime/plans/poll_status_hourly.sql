-- Polls and distinct devices per hour and status code.
SELECT date_trunc('hour', creation_time) AS hour, status_code, CAST(count(*) AS BIGINT) AS polls,
       CAST(count(DISTINCT device_id) AS BIGINT) AS devices
FROM polls WHERE creation_time IS NOT NULL GROUP BY 1, 2
