-- Distinct poll rows.
SELECT DISTINCT seq, device_id, creation_time, status_code, error_code, received_at FROM polls
