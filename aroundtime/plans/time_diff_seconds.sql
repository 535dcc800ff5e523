-- Arrival delay in seconds.
SELECT seq, (epoch_us(received_at) - epoch_us(creation_time)) / 1000000.0 AS delay_seconds FROM polls
