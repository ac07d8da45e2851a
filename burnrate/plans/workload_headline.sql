-- Headline workload cost over views other than the overlapping project view.
WITH t AS (
  SELECT view, trim(line) AS s FROM workload_store_lines
), v AS (
  SELECT view, s::JSON AS j
  FROM t
  WHERE s <> '' AND json_valid(s) AND json_type(s::JSON) = 'ARRAY' AND json_array_length(s) >= 4
), rows AS (
  SELECT view, strptime(j->>'$[0]', '%Y-%m-%d')::DATE AS date, (j->>'$[3]')::DECIMAL(28, 9) AS cost,
         CASE WHEN json_array_length(j) >= 5 AND json_type(j, '$[4]') <> 'NULL'
              THEN (j->>'$[4]')::DECIMAL(28, 9) ELSE (j->>'$[3]')::DECIMAL(28, 9) END AS gross
  FROM v
  WHERE json_type(j, '$[0]') = 'VARCHAR' AND try_strptime(j->>'$[0]', '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(j->>'$[0]', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND json_type(j, '$[1]') = 'VARCHAR' AND json_type(j, '$[2]') = 'VARCHAR'
    AND json_type(j, '$[3]') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND (json_array_length(j) < 5 OR json_type(j, '$[4]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'))
), per_view AS (
  SELECT view, round(SUM(cost), 4) AS cost, round(SUM(gross), 4) AS gross FROM rows GROUP BY view
)
SELECT CAST(COALESCE(SUM(cost), 0) AS DECIMAL(38, 4)) AS cost, CAST(COALESCE(SUM(gross), 0) AS DECIMAL(38, 4)) AS gross,
       CAST(COUNT(*) AS INTEGER) AS views_counted
FROM per_view WHERE view <> 'gcp-projects'
