-- Daily workload cost per group and per view from the valid store lines, days rounding to zero left out.
WITH t AS (
  SELECT view, trim(line) AS s FROM workload_store_lines
), v AS (
  SELECT view, s::JSON AS j
  FROM t
  WHERE s <> '' AND json_valid(s) AND json_type(s::JSON) = 'ARRAY' AND json_array_length(s) >= 4
), rows AS (
  SELECT view, strptime(j->>'$[0]', '%Y-%m-%d')::DATE AS date,
         CASE WHEN j->>'$[1]' = '' THEN '(unlabelled)' ELSE j->>'$[1]' END AS group_name,
         (j->>'$[3]')::DECIMAL(28, 9) AS cost
  FROM v
  WHERE json_type(j, '$[0]') = 'VARCHAR' AND try_strptime(j->>'$[0]', '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(j->>'$[0]', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND json_type(j, '$[1]') = 'VARCHAR' AND json_type(j, '$[2]') = 'VARCHAR'
    AND json_type(j, '$[3]') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND (json_array_length(j) < 5 OR json_type(j, '$[4]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'))
), s AS (
  SELECT view, 'group' AS scope, group_name, date, round(SUM(cost), 4) AS cost FROM rows GROUP BY ALL
  UNION ALL
  SELECT view, 'view' AS scope, CAST(NULL AS VARCHAR) AS group_name, date, round(SUM(cost), 4) FROM rows GROUP BY view, date
)
SELECT view, scope, group_name, date, CAST(cost AS DECIMAL(38, 4)) AS cost FROM s WHERE cost <> 0
