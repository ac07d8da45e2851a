-- Year-to-date and month spend per provider and service as of 2026-05-10, ranked by year to date.
WITH g AS (
  SELECT provider,
         CASE WHEN service IS NULL OR service = '' THEN '(unspecified)' ELSE service END AS service,
         SUM(amount) AS ytd,
         COALESCE(SUM(amount) FILTER (WHERE date >= DATE '2026-05-01'), 0) AS month
  FROM spend_ledger
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
    AND date BETWEEN DATE '2026-01-01' AND DATE '2026-05-10'
  GROUP BY ALL
)
SELECT provider, service, CAST(ytd AS DOUBLE) AS ytd, CAST(month AS DOUBLE) AS month,
       CAST(row_number() OVER (PARTITION BY provider ORDER BY ytd DESC, service ASC) AS INTEGER) AS rank
FROM g
