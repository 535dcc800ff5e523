-- Error codes with a label for none.
SELECT seq, coalesce(error_code, 'WITHOUT_ERR') AS error_code FROM polls
