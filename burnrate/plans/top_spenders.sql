-- Top eight positive services by 2026 year-to-date spend per provider (as of 2026-05-10), the rest as 'Other (n)'.
WITH s AS (
  SELECT provider, CASE WHEN service IS NULL OR service = '' THEN '(unspecified)' ELSE service END AS service,
         SUM(amount) AS v
  FROM spend_ledger
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
    AND date BETWEEN DATE '2026-01-01' AND DATE '2026-05-10'
  GROUP BY ALL
  HAVING SUM(amount) > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY provider ORDER BY v DESC, service ASC) AS rn FROM s
), t AS (
  SELECT provider, SUM(v) AS total FROM s GROUP BY provider
), picked AS (
  SELECT provider, CAST(rn AS INTEGER) AS rank, service, v FROM r WHERE rn <= 8
  UNION ALL
  SELECT provider, 9, 'Other (' || COUNT(*) || ')', SUM(v) FROM r WHERE rn > 8 GROUP BY provider
)
SELECT picked.provider, rank, service, CAST(v AS DOUBLE) AS value, CAST(v AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM picked JOIN t ON t.provider = picked.provider
