-- Store rows summed per view, day, group and item; zero items dropped; top 8 per day kept, the rest folded into Other.
WITH t AS (
  SELECT view, trim(line) AS s FROM workload_store_lines
), v AS (
  SELECT view, s::JSON AS j
  FROM t
  WHERE s <> '' AND json_valid(s) AND json_type(s::JSON) = 'ARRAY' AND json_array_length(s) >= 4
), rows AS (
  SELECT view, strptime(j->>'$[0]', '%Y-%m-%d')::DATE AS date, j->>'$[1]' AS group_name, j->>'$[2]' AS item,
         (j->>'$[3]')::DECIMAL(28, 9) AS cost,
         CASE WHEN json_array_length(j) >= 5 AND json_type(j, '$[4]') <> 'NULL'
              THEN (j->>'$[4]')::DECIMAL(28, 9) ELSE (j->>'$[3]')::DECIMAL(28, 9) END AS gross
  FROM v
  WHERE json_type(j, '$[0]') = 'VARCHAR' AND try_strptime(j->>'$[0]', '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(j->>'$[0]', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND json_type(j, '$[1]') = 'VARCHAR' AND json_type(j, '$[2]') = 'VARCHAR'
    AND json_type(j, '$[3]') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND (json_array_length(j) < 5 OR json_type(j, '$[4]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'))
), items AS (
  SELECT view, date, group_name, item, SUM(cost) AS cost, SUM(gross) AS gross FROM rows GROUP BY ALL
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY view, date, group_name ORDER BY cost DESC, item ASC) AS rn
  FROM items
  WHERE NOT (round(cost, 4) = 0 AND round(gross, 4) = 0)
), tail AS (
  SELECT view, date, group_name, 'Other' AS item, true AS is_tail, SUM(cost) AS cost, SUM(gross) AS gross
  FROM kept WHERE rn > 8 GROUP BY view, date, group_name
)
SELECT view, date, group_name, item, false AS is_tail, CAST(round(cost, 4) AS DECIMAL(38, 4)) AS cost,
       CAST(round(gross, 4) AS DECIMAL(38, 4)) AS gross
FROM kept WHERE rn <= 8
UNION ALL
SELECT view, date, group_name, item, is_tail, CAST(round(cost, 4) AS DECIMAL(38, 4)), CAST(round(gross, 4) AS DECIMAL(38, 4))
FROM tail WHERE NOT (round(cost, 4) = 0 AND round(gross, 4) = 0)
