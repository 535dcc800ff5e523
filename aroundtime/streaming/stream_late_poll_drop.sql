-- Hourly kept and dropped rows; dropped when more than six hours late.
SELECT date_trunc('hour', creation_time) AS hour,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(creation_time) <= 21600000000) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(creation_time) > 21600000000) AS BIGINT) AS dropped
FROM polls WHERE creation_time IS NOT NULL GROUP BY 1
