-- Polls per device and day in fixed error-code columns.
SELECT device_id, CAST(creation_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS polls,
       CAST(count(*) FILTER (WHERE error_code IS NULL) AS BIGINT) AS without_err,
       CAST(count(*) FILTER (WHERE error_code = 'TIMEOUT') AS BIGINT) AS timeout,
       CAST(count(*) FILTER (WHERE error_code = 'DNS_FAILURE') AS BIGINT) AS dns_failure,
       CAST(count(*) FILTER (WHERE error_code = 'CONN_RESET') AS BIGINT) AS conn_reset,
       CAST(count(*) FILTER (WHERE error_code = 'TLS_HANDSHAKE') AS BIGINT) AS tls_handshake,
       CAST(count(*) FILTER (WHERE error_code = 'HTTP_ERROR') AS BIGINT) AS http_error,
       CAST(count(*) FILTER (WHERE error_code NOT IN ('TIMEOUT', 'DNS_FAILURE', 'CONN_RESET', 'TLS_HANDSHAKE', 'HTTP_ERROR')) AS BIGINT) AS other_error
FROM polls WHERE device_id IS NOT NULL AND creation_time IS NOT NULL GROUP BY 1, 2
