-- Position of status rows per device and day, latest first, lowest seq first.
SELECT seq, device_id, creation_time, status, CAST(row_number() OVER (PARTITION BY device_id, CAST(creation_time AS DATE) ORDER BY creation_time DESC, seq ASC) AS INTEGER) AS rank FROM connectivity_log WHERE creation_time IS NOT NULL
