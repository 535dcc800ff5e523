-- Per device, poll rows that are exact copies of another.
WITH w AS (
  SELECT device_id, count(*) AS n FROM polls GROUP BY seq, device_id, creation_time, status_code, error_code, received_at
)
SELECT device_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM w GROUP BY device_id HAVING sum(n) > count(*)
