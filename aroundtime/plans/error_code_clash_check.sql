-- Error codes whose spellings differ only in case or edge spaces.
WITH c AS (
  SELECT error_code, count(*) AS n FROM polls WHERE error_code IS NOT NULL GROUP BY 1
)
SELECT upper(trim(error_code)) AS normal_code, list_sort(list(error_code)) AS spellings, CAST(sum(n) AS BIGINT) AS polls
FROM c GROUP BY 1 HAVING count(*) >= 2
