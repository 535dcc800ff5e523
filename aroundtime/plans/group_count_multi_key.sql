-- Poll rows per device and status code.
SELECT device_id, status_code, CAST(count(*) AS BIGINT) AS polls FROM polls WHERE status_code IS NOT NULL GROUP BY 1, 2
