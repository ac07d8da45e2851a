-- Each positive top item's (top 12 plus Other) share of its scope's positive workload cost.
WITH t AS (
  SELECT view, trim(line) AS s FROM workload_store_lines
), v AS (
  SELECT view, s::JSON AS j
  FROM t
  WHERE s <> '' AND json_valid(s) AND json_type(s::JSON) = 'ARRAY' AND json_array_length(s) >= 4
), rows AS (
  SELECT view, CASE WHEN j->>'$[1]' = '' THEN '(unlabelled)' ELSE j->>'$[1]' END AS group_name, j->>'$[2]' AS item,
         (j->>'$[3]')::DECIMAL(28, 9) AS cost,
         CASE WHEN json_array_length(j) >= 5 AND json_type(j, '$[4]') <> 'NULL'
              THEN (j->>'$[4]')::DECIMAL(28, 9) ELSE (j->>'$[3]')::DECIMAL(28, 9) END AS gross
  FROM v
  WHERE json_type(j, '$[0]') = 'VARCHAR' AND try_strptime(j->>'$[0]', '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(j->>'$[0]', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND json_type(j, '$[1]') = 'VARCHAR' AND json_type(j, '$[2]') = 'VARCHAR'
    AND json_type(j, '$[3]') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND (json_array_length(j) < 5 OR json_type(j, '$[4]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'))
), scoped AS (
  SELECT view, 'group' AS scope, group_name, item, SUM(cost) AS cost, SUM(gross) AS gross FROM rows GROUP BY ALL
  UNION ALL
  SELECT view, 'view' AS scope, CAST(NULL AS VARCHAR) AS group_name, item, SUM(cost), SUM(gross) FROM rows GROUP BY view, item
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY view, scope, group_name ORDER BY cost DESC, item ASC) AS rn FROM scoped
), items AS (
  SELECT view, scope, group_name, item, CAST(rn AS INTEGER) AS rank, round(cost, 4) AS cost FROM ranked WHERE rn <= 12
  UNION ALL
  SELECT view, scope, group_name, 'Other', 13, round(SUM(cost), 4) FROM ranked WHERE rn > 12 GROUP BY view, scope, group_name
), pos AS (
  SELECT * FROM items WHERE cost > 0
)
SELECT view, scope, group_name, rank, item,
       CAST(cost AS DOUBLE) / SUM(CAST(cost AS DOUBLE)) OVER (PARTITION BY view, scope, group_name) AS share
FROM pos
