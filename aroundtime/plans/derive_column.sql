-- Status text and error label per poll.
SELECT seq, status_code, error_code, CAST(status_code AS VARCHAR) AS status_text, coalesce(error_code, 'WITHOUT_ERR') AS error_label FROM polls
