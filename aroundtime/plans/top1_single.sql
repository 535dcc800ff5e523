-- The latest status row of each device.
SELECT seq, device_id, creation_time, status, received_at FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY creation_time DESC, seq ASC) AS r FROM connectivity_log WHERE creation_time IS NOT NULL) WHERE r = 1
