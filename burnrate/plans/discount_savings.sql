-- Month x view grid of workload net, gross and saving for the 12 latest months, plus all-time totals per view.
WITH t AS (
  SELECT view, trim(line) AS s FROM workload_store_lines
), v AS (
  SELECT view, s::JSON AS j
  FROM t
  WHERE s <> '' AND json_valid(s) AND json_type(s::JSON) = 'ARRAY' AND json_array_length(s) >= 4
), rows AS (
  SELECT view, strftime(strptime(j->>'$[0]', '%Y-%m-%d'), '%Y-%m') AS month, (j->>'$[3]')::DECIMAL(28, 9) AS cost,
         CASE WHEN json_array_length(j) >= 5 AND json_type(j, '$[4]') <> 'NULL'
              THEN (j->>'$[4]')::DECIMAL(28, 9) ELSE (j->>'$[3]')::DECIMAL(28, 9) END AS gross
  FROM v
  WHERE json_type(j, '$[0]') = 'VARCHAR' AND try_strptime(j->>'$[0]', '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(j->>'$[0]', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND json_type(j, '$[1]') = 'VARCHAR' AND json_type(j, '$[2]') = 'VARCHAR'
    AND json_type(j, '$[3]') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND (json_array_length(j) < 5 OR json_type(j, '$[4]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'))
), monthly AS (
  SELECT view, month, round(SUM(cost), 4) AS net, round(SUM(gross), 4) AS gross FROM rows GROUP BY ALL
), months AS (
  SELECT month, row_number() OVER (ORDER BY month DESC) AS month_rank FROM (SELECT DISTINCT month FROM monthly)
  QUALIFY month_rank <= 12
), views AS (
  SELECT DISTINCT view FROM monthly
), grid AS (
  SELECT m.month, v.view, m.month_rank FROM months m CROSS JOIN views v
)
SELECT g.month, g.view, CAST(g.month_rank AS INTEGER) AS month_rank, CAST(mo.net AS DECIMAL(38, 4)) AS net,
       CAST(mo.gross AS DECIMAL(38, 4)) AS gross,
       CASE WHEN mo.net IS NULL THEN NULL
            WHEN mo.gross > 0 THEN 1 - CAST(mo.net AS DOUBLE) / CAST(mo.gross AS DOUBLE) ELSE 0 END AS saving
FROM grid g LEFT JOIN monthly mo ON mo.month = g.month AND mo.view = g.view
UNION ALL
SELECT 'total', view, NULL, CAST(SUM(net) AS DECIMAL(38, 4)), CAST(SUM(gross) AS DECIMAL(38, 4)),
       CASE WHEN SUM(gross) > 0 THEN 1 - CAST(SUM(net) AS DOUBLE) / CAST(SUM(gross) AS DOUBLE) ELSE 0 END
FROM monthly GROUP BY view
