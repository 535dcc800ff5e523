-- Arrival delay in minutes.
SELECT seq, (epoch_us(received_at) - epoch_us(creation_time)) / 60000000.0 AS delay_minutes FROM polls
