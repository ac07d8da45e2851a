-- Current-month run rates per provider as of 2026-05-10 (31-day May, 30-day April).
WITH t AS (
  SELECT provider,
         CAST(COALESCE(SUM(amount) FILTER (WHERE date BETWEEN DATE '2026-05-01' AND DATE '2026-05-10'), 0) AS DOUBLE) AS mtd,
         CAST(COALESCE(SUM(amount) FILTER (WHERE date >= DATE '2026-04-01' AND date < DATE '2026-05-01'), 0) AS DOUBLE) AS prev,
         COUNT(DISTINCT date) FILTER (WHERE date BETWEEN DATE '2026-05-01' AND DATE '2026-05-10') AS days
  FROM spend_ledger
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
  GROUP BY provider
), r AS (
  SELECT provider, mtd, prev,
         CAST(CASE WHEN provider IN ('digitalocean', 'ibm-power', 'ibm-z') THEN 31 WHEN days > 0 THEN days ELSE 10 END
              AS INTEGER) AS data_days
  FROM t
)
SELECT provider, data_days, 31 AS days_in_month, mtd / data_days AS avg_daily, mtd / data_days * 31 AS projected,
       mtd / data_days * 31 * 12 AS yearly, prev / 30 AS last_month_avg, mtd / 31 * 12 / 365 AS daily_avg_over_year
FROM r
