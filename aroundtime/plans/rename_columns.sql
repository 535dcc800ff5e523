-- Poll columns renamed apart from order columns.
SELECT seq, device_id AS poll_device_id, creation_time AS poll_time FROM polls
