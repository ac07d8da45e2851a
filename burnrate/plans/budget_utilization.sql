-- Projected year total against the 2026 budget per provider, as of 2026-05-10 (day 130, 235 days left).
WITH b AS (
  SELECT provider, year, annualBudget AS annual_budget, COALESCE(alertThreshold, 0.9) AS alert_threshold
  FROM budget_records
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z') AND annualBudget > 0
  QUALIFY row_number() OVER (PARTITION BY provider, year ORDER BY updated_at DESC) = 1
), t AS (
  SELECT provider,
         CAST(COALESCE(SUM(amount) FILTER (WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-05-10'), 0) AS DOUBLE) AS ytd
  FROM spend_ledger
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
  GROUP BY provider
), m AS (
  SELECT provider, ytd + ytd / 130 * 235 AS burn FROM t
)
SELECT m.provider, b.annual_budget, b.alert_threshold, m.burn AS projected_total, m.burn / b.annual_budget AS utilization,
       b.annual_budget - m.burn AS remaining,
       b.alert_threshold > 0 AND m.burn / b.annual_budget >= b.alert_threshold AS alert
FROM m JOIN b ON b.provider = m.provider AND b.year = 2026
