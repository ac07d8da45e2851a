-- Money totals across providers as of 2026-05-10: units USD or empty only; alerts counted in any unit.
WITH known AS (
  SELECT * FROM spend_ledger
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
), b AS (
  SELECT provider, annualBudget AS annual_budget, COALESCE(currency, 'USD') AS currency,
         COALESCE(alertThreshold, 0.9) AS alert_threshold
  FROM budget_records
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z') AND annualBudget > 0
    AND year = 2026
  QUALIFY row_number() OVER (PARTITION BY provider, year ORDER BY updated_at DESC) = 1
), earliest AS (
  SELECT provider, currency FROM known
  QUALIFY row_number() OVER (PARTITION BY provider ORDER BY date, service ASC NULLS FIRST, currency) = 1
), t AS (
  SELECT provider,
         CAST(COALESCE(SUM(amount) FILTER (WHERE date BETWEEN DATE '2026-05-01' AND DATE '2026-05-10'), 0) AS DOUBLE) AS mtd,
         CAST(COALESCE(SUM(amount) FILTER (WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-05-10'), 0) AS DOUBLE) AS ytd
  FROM known
  GROUP BY provider
), m AS (
  SELECT t.provider, t.mtd, t.ytd, t.ytd + t.ytd / 130 * 235 AS burn, b.annual_budget,
         CASE WHEN b.annual_budget IS NOT NULL AND COALESCE(b.currency, '') <> '' THEN b.currency
              ELSE earliest.currency END AS unit,
         b.annual_budget IS NOT NULL AND b.alert_threshold > 0
           AND (t.ytd + t.ytd / 130 * 235) / b.annual_budget >= b.alert_threshold AS alert
  FROM t LEFT JOIN b ON b.provider = t.provider JOIN earliest ON earliest.provider = t.provider
)
SELECT DATE '2026-05-10' AS as_of,
       COALESCE(SUM(mtd) FILTER (WHERE unit IN ('USD', '')), 0) AS month_total,
       COALESCE(SUM(ytd) FILTER (WHERE unit IN ('USD', '')), 0) AS ytd_total,
       COALESCE(SUM(burn) FILTER (WHERE unit IN ('USD', '')), 0) AS burn_total,
       COALESCE(SUM(burn) FILTER (WHERE unit IN ('USD', '') AND annual_budget IS NOT NULL), 0) AS projected_total,
       COALESCE(SUM(annual_budget) FILTER (WHERE unit IN ('USD', '') AND annual_budget IS NOT NULL), 0) AS budget_total,
       CAST(COUNT(*) FILTER (WHERE alert) AS INTEGER) AS alert_count
FROM m
