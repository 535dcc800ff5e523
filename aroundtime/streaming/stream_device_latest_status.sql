-- Each device's row with the greatest time, ties to the lowest seq.
SELECT device_id, status, creation_time AS status_time, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY creation_time DESC, seq ASC) AS rn
  FROM connectivity_log WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
) WHERE rn = 1
