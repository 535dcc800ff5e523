-- Each distinct poll row once.
SELECT DISTINCT seq, device_id, creation_time, status_code, error_code, received_at FROM polls
