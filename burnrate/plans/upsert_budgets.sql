-- Latest valid budget save per provider and year.
SELECT provider, year, annualBudget AS annual_budget, COALESCE(currency, 'USD') AS currency,
       COALESCE(alertThreshold, 0.9) AS alert_threshold
FROM budget_records
WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z') AND annualBudget > 0
QUALIFY row_number() OVER (PARTITION BY provider, year ORDER BY updated_at DESC) = 1
