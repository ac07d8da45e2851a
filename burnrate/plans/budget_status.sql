-- Status flags per provider with a 2026 budget as of 2026-05-10 (day 130, 235 days left, 31-day month).
WITH b AS (
  SELECT provider, annualBudget AS annual_budget
  FROM budget_records
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z') AND annualBudget > 0
    AND year = 2026
  QUALIFY row_number() OVER (PARTITION BY provider, year ORDER BY updated_at DESC) = 1
), t AS (
  SELECT provider,
         CAST(COALESCE(SUM(amount) FILTER (WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-05-10'), 0) AS DOUBLE) AS ytd,
         COUNT(DISTINCT date) FILTER (WHERE date BETWEEN DATE '2026-05-01' AND DATE '2026-05-10') AS days
  FROM spend_ledger
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
  GROUP BY provider
), r AS (
  SELECT t.provider, t.ytd / 130 AS rate,
         CASE WHEN t.ytd / 130 > 0 THEN (b.annual_budget - t.ytd) / (t.ytd / 130) ELSE 0 END AS days_left,
         CASE WHEN t.provider IN ('digitalocean', 'ibm-power', 'ibm-z') THEN 31 WHEN t.days > 0 THEN t.days ELSE 10 END
           AS data_days
  FROM t JOIN b ON b.provider = t.provider
)
SELECT provider, rate <= 0 AS no_burn, days_left <= 0 AND NOT rate <= 0 AS already_spent,
       (days_left <= 0 AND NOT rate <= 0) OR (NOT rate <= 0 AND days_left < 235) AS at_risk,
       data_days < 31 AS partial_month
FROM r
