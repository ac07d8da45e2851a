-- Months and days until each 2026 budget runs out at the year-to-date rate (as of 2026-05-10, day 130).
WITH b AS (
  SELECT provider, annualBudget AS annual_budget
  FROM budget_records
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z') AND annualBudget > 0
    AND year = 2026
  QUALIFY row_number() OVER (PARTITION BY provider, year ORDER BY updated_at DESC) = 1
), t AS (
  SELECT provider,
         CAST(COALESCE(SUM(amount) FILTER (WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-05-10'), 0) AS DOUBLE) AS ytd
  FROM spend_ledger
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
  GROUP BY provider
), r AS (
  SELECT t.provider, t.ytd, t.ytd / 130 AS rate, b.annual_budget FROM t JOIN b ON b.provider = t.provider
)
SELECT provider,
       CASE WHEN rate > 0 THEN annual_budget / (rate * 30.4375) - 130 / 30.4375 ELSE 0 END AS months_until_exhausted,
       CASE WHEN rate > 0 THEN (annual_budget - ytd) / rate ELSE 0 END AS days_until_exhausted,
       CASE WHEN rate > 0 THEN DATE '2026-05-10' + CAST(trunc((annual_budget - ytd) / rate) AS INTEGER) END AS exhausted_date
FROM r
