-- Each provider's 2026 budget, billing cadence and reporting unit (budget currency, else its earliest ledger row's).
WITH known AS (
  SELECT * FROM spend_ledger WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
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
)
SELECT e.provider, 2026 AS year, b.annual_budget, b.alert_threshold,
       e.provider IN ('digitalocean', 'ibm-power', 'ibm-z') AS monthly_billed,
       CASE WHEN b.annual_budget IS NOT NULL AND COALESCE(b.currency, '') <> '' THEN b.currency ELSE e.currency END AS unit
FROM earliest e LEFT JOIN b ON b.provider = e.provider
