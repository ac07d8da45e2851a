-- Active days (rounded day cost strictly above 5% of the group's peak day) and cost per active day.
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
), d AS (
  SELECT view, group_name, date, round(SUM(cost), 4) AS day_cost, SUM(cost) AS cost FROM rows GROUP BY ALL
), g AS (
  SELECT view, group_name, SUM(cost) AS total, GREATEST(MAX(day_cost), 0) AS peak FROM d GROUP BY ALL
), a AS (
  SELECT g.view, g.group_name, g.total, COUNT(*) FILTER (WHERE d.day_cost > 0.05 * g.peak) AS active
  FROM g JOIN d ON d.view = g.view AND d.group_name = g.group_name
  GROUP BY g.view, g.group_name, g.total
)
SELECT view, group_name, CAST(round(total, 4) AS DECIMAL(38, 4)) AS total_cost, CAST(active AS INTEGER) AS active_days,
       CAST(round(CASE WHEN active > 0 THEN total / active ELSE 0 END, 4) AS DECIMAL(38, 4)) AS cost_per_active_day
FROM a
