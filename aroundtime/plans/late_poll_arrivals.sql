-- Rows and devices per arrival day and lateness band.
WITH b AS (
  SELECT *, epoch_us(received_at) - epoch_us(creation_time) AS late FROM polls
)
SELECT CAST(received_at AS DATE) AS arrival_day,
       CASE WHEN creation_time IS NULL THEN 'no_time' WHEN late < 0 THEN 'negative'
            WHEN late <= 60000000 THEN 'on_time' WHEN late <= 3600000000 THEN '1m_1h'
            WHEN late <= 86400000000 THEN '1h_1d' ELSE 'over_1d' END AS band,
       CAST(count(*) AS BIGINT) AS polls, CAST(count(DISTINCT device_id) AS BIGINT) AS devices
FROM b GROUP BY 1, 2
