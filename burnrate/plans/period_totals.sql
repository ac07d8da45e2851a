-- Month to date, previous calendar month, year to date and data days per provider, as of 2026-05-10.
SELECT provider,
       DATE '2026-05-10' AS as_of,
       CAST(COALESCE(SUM(amount) FILTER (WHERE date BETWEEN DATE '2026-05-01' AND DATE '2026-05-10'), 0) AS DOUBLE) AS mtd,
       CAST(COALESCE(SUM(amount) FILTER (WHERE date >= DATE '2026-04-01' AND date < DATE '2026-05-01'), 0) AS DOUBLE) AS prev_month_total,
       CAST(COALESCE(SUM(amount) FILTER (WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-05-10'), 0) AS DOUBLE) AS ytd,
       CAST(COUNT(DISTINCT date) FILTER (WHERE date BETWEEN DATE '2026-05-01' AND DATE '2026-05-10') AS INTEGER) AS days_with_data
FROM spend_ledger
WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
GROUP BY provider
