-- Polls that arrived within a minute.
SELECT * FROM polls WHERE epoch_us(received_at) - epoch_us(creation_time) BETWEEN 0 AND 60000000
