-- Poll rows per device.
SELECT device_id, CAST(count(*) AS BIGINT) AS polls FROM polls GROUP BY 1
