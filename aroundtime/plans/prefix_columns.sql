-- Poll columns prefixed, the device id kept.
SELECT seq AS poll_seq, device_id, creation_time AS poll_creation_time, status_code AS poll_status_code, error_code AS poll_error_code, received_at AS poll_received_at FROM polls
