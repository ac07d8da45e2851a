-- Year-end burn per provider at the year-to-date daily rate, as of 2026-05-10 (day 130, 235 days left).
WITH t AS (
  SELECT provider,
         CAST(COALESCE(SUM(amount) FILTER (WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-05-10'), 0) AS DOUBLE) AS ytd
  FROM spend_ledger
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
  GROUP BY provider
)
SELECT provider, ytd, 130 AS doy, 235 AS rem, ytd / 130 AS rate, ytd + ytd / 130 * 235 AS burn
FROM t
