-- Status codes as 64-bit integers.
SELECT seq, CAST(status_code AS BIGINT) AS status_code FROM polls
