-- Polls per minute of event time and status code over all rows.
SELECT date_trunc('minute', creation_time) AS minute, status_code, CAST(count(*) AS BIGINT) AS polls
FROM polls WHERE creation_time IS NOT NULL GROUP BY 1, 2
