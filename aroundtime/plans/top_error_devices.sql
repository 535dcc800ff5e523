-- Per day, the ten devices with the most failed polls.
WITH a AS (
  SELECT CAST(creation_time AS DATE) AS day, device_id, count(error_code) AS error_polls, count(*) AS polls
  FROM polls WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
  GROUP BY 1, 2 HAVING count(error_code) > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY error_polls DESC, device_id ASC) AS rank FROM a
)
SELECT day, CAST(rank AS INTEGER) AS rank, device_id, CAST(error_polls AS BIGINT) AS error_polls, CAST(polls AS BIGINT) AS polls
FROM r WHERE rank <= 10
