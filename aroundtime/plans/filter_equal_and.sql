-- OFFLINE rows of known devices.
SELECT * FROM connectivity_log WHERE status = 'OFFLINE' AND device_id IS NOT NULL
