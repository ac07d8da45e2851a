-- Headline figures as of each 2026 month end up to April and as of 2026-05-10, plus a '(total)' row per snapshot.
WITH known AS (
  SELECT * FROM spend_ledger WHERE provider IN ('gcp', 'aws', 'azure', 'fastly', 'digitalocean', 'ibm-power', 'ibm-z')
), a(snapshot, as_of, doy) AS (
  VALUES ('2026-01', DATE '2026-01-31', 31), ('2026-02', DATE '2026-02-28', 59), ('2026-03', DATE '2026-03-31', 90),
         ('2026-04', DATE '2026-04-30', 120), ('2026-05', DATE '2026-05-10', 130)
), p AS (
  SELECT DISTINCT provider FROM known
), agg AS (
  SELECT a.snapshot, k.provider,
         SUM(k.amount) FILTER (WHERE k.date >= date_trunc('month', a.as_of)::DATE) AS mtd, SUM(k.amount) AS ytd
  FROM a JOIN known k ON k.date BETWEEN DATE '2026-01-01' AND a.as_of
  GROUP BY ALL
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
), m AS (
  SELECT a.snapshot, p.provider, a.as_of,
         CAST(COALESCE(agg.mtd, 0) AS DOUBLE) AS mtd, CAST(COALESCE(agg.ytd, 0) AS DOUBLE) AS ytd,
         CAST(COALESCE(agg.ytd, 0) AS DOUBLE) + CAST(COALESCE(agg.ytd, 0) AS DOUBLE) / a.doy * (365 - a.doy) AS burn,
         b.annual_budget, b.alert_threshold,
         CASE WHEN b.annual_budget IS NOT NULL AND COALESCE(b.currency, '') <> '' THEN b.currency
              ELSE earliest.currency END AS unit
  FROM a CROSS JOIN p
  LEFT JOIN agg ON agg.snapshot = a.snapshot AND agg.provider = p.provider
  LEFT JOIN b ON b.provider = p.provider
  JOIN earliest ON earliest.provider = p.provider
)
SELECT snapshot, provider, as_of AS snap_as_of, mtd, ytd, burn,
       CASE WHEN annual_budget IS NOT NULL THEN burn / annual_budget END AS utilization,
       CASE WHEN annual_budget IS NOT NULL THEN alert_threshold > 0 AND burn / annual_budget >= alert_threshold END AS alert
FROM m
UNION ALL
SELECT snapshot, '(total)', as_of,
       COALESCE(SUM(mtd) FILTER (WHERE unit IN ('USD', '')), 0), COALESCE(SUM(ytd) FILTER (WHERE unit IN ('USD', '')), 0),
       COALESCE(SUM(burn) FILTER (WHERE unit IN ('USD', '')), 0), CAST(NULL AS DOUBLE), CAST(NULL AS BOOLEAN)
FROM m GROUP BY snapshot, as_of
