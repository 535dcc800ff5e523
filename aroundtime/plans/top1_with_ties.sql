-- Polls at the last poll time of their device and day.
SELECT seq, device_id, creation_time, status_code, error_code, received_at FROM (SELECT *, dense_rank() OVER (PARTITION BY device_id, CAST(creation_time AS DATE) ORDER BY creation_time DESC) AS r FROM polls WHERE creation_time IS NOT NULL) WHERE r = 1
