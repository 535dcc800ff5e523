-- Polls without the feed index.
SELECT device_id, creation_time, status_code, error_code, received_at FROM polls
