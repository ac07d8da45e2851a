-- Budget in force on each day of 2025 and the year's projected total as of that day.
WITH saves AS (
  SELECT provider, annualBudget, COALESCE(currency, 'USD') AS currency, COALESCE(alertThreshold, 0.9) AS threshold, updated_at
  FROM budget_records
  WHERE year = 2025 AND annualBudget > 0 AND provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
), days AS (
  SELECT provider, d::DATE AS date, (d + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS day_end
  FROM (SELECT DISTINCT provider FROM saves), range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(d)
), in_force AS (
  SELECT days.provider, date, annualBudget, currency, threshold,
         COALESCE((SELECT SUM(amount) FROM spend_ledger l WHERE l.provider = days.provider AND year(l.date) = 2025 AND l.date <= days.date), 0)::DOUBLE AS ytd
  FROM days ASOF LEFT JOIN saves ON days.provider = saves.provider AND saves.updated_at < day_end
), projected AS (
  SELECT *, ytd + ytd / dayofyear(date) * (365 - dayofyear(date)) AS total FROM in_force
)
SELECT provider, date, annualBudget AS annual_budget, currency, threshold AS alert_threshold, total AS projected_total,
       total / annualBudget AS utilization, threshold > 0 AND total / annualBudget >= threshold AS alert
FROM projected
