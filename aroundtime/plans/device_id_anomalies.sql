-- Malformed or missing device ids per table.
WITH t AS (
  SELECT 'dispatches' AS source_table, device_id FROM dispatches
  UNION ALL SELECT 'polls', device_id FROM polls
  UNION ALL SELECT 'connectivity_log', device_id FROM connectivity_log
), a AS (
  SELECT source_table, device_id, CAST(count(*) AS BIGINT) AS rows FROM t
  WHERE device_id IS NULL OR NOT regexp_full_match(device_id, 'dv-[0-9a-f]{12}') GROUP BY 1, 2
)
SELECT source_table, device_id, rows,
       CASE WHEN device_id IS NULL THEN 'null'
            WHEN regexp_full_match(trim(device_id), 'dv-[0-9a-f]{12}') THEN 'whitespace'
            WHEN regexp_full_match(lower(device_id), 'dv-[0-9a-f]{12}') THEN 'case'
            WHEN length(device_id) > 15 THEN 'too_long' ELSE 'other' END AS reason
FROM a
