-- Column and row counts of the three report tables.
SELECT 'dispatches' AS "table", 6 AS columns, CAST(count(*) AS BIGINT) AS rows FROM dispatches
UNION ALL SELECT 'polls', 6, CAST(count(*) AS BIGINT) FROM polls
UNION ALL SELECT 'connectivity_log', 5, CAST(count(*) AS BIGINT) FROM connectivity_log
