-- Twelve monthly points per provider for 2026 as of 2026-05-10: actuals, May actual plus 21 days at the rate, later months at the rate.
WITH known AS (
  SELECT * FROM spend_ledger WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
), rates AS (
  SELECT provider,
         CAST(COALESCE(SUM(amount) FILTER (WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-05-10'), 0) AS DOUBLE) / 130
           AS rate
  FROM known GROUP BY provider
), actual AS (
  SELECT provider, month(date) AS month, CAST(SUM(amount) AS DOUBLE) AS actual
  FROM known WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-05-10' GROUP BY ALL
), grid AS (
  SELECT r.provider, r.rate, m.month,
         day(last_day(make_date(2026, m.month, 1))) AS dim
  FROM rates r, (SELECT unnest(range(1, 13)) AS month) m
), pts AS (
  SELECT g.provider, CAST(g.month AS INTEGER) AS month,
         CASE WHEN g.month < 5 THEN COALESCE(a.actual, 0)
              WHEN g.month = 5 THEN COALESCE(a.actual, 0) + g.rate * (g.dim - 10)
              ELSE g.rate * g.dim END AS amount,
         g.month >= 5 AS forecast
  FROM grid g LEFT JOIN actual a ON a.provider = g.provider AND a.month = g.month
)
SELECT provider, month, amount, forecast,
       SUM(amount) OVER (PARTITION BY provider ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM pts
