-- Dense rank of polls per device and day, earliest first.
SELECT seq, device_id, creation_time, CAST(dense_rank() OVER (PARTITION BY device_id, CAST(creation_time AS DATE) ORDER BY creation_time ASC) AS INTEGER) AS rank FROM polls WHERE creation_time IS NOT NULL
