-- Poll rows per device and error code.
SELECT device_id, error_code, CAST(count(*) AS BIGINT) AS polls FROM polls GROUP BY 1, 2
