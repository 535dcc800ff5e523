-- The poll columns the report reads.
SELECT device_id, creation_time, status_code, error_code FROM polls
