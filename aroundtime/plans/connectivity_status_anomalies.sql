-- Status spellings other than exactly ONLINE or OFFLINE.
WITH a AS (
  SELECT status, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT device_id) AS BIGINT) AS devices
  FROM connectivity_log WHERE status IS NULL OR status NOT IN ('ONLINE', 'OFFLINE') GROUP BY status
)
SELECT status, rows, devices,
       CASE WHEN upper(regexp_replace(status, '[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}\x{00AD}\-\x{2010}\x{2011}\x{2012}\x{2013}\x{2014}]', '', 'g')) IN ('ONLINE', 'OFFLINE')
            THEN upper(regexp_replace(status, '[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}\x{00AD}\-\x{2010}\x{2011}\x{2012}\x{2013}\x{2014}]', '', 'g')) END AS mapped
FROM a
