-- Polls created at or before arrival.
SELECT * FROM polls WHERE creation_time <= received_at
