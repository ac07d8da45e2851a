-- Billable IBM cost per provider, month and resource from the latest report of each account and month.
WITH latest AS (
  SELECT * FROM ibm_usage_reports
  WHERE provider IN ('ibm-power', 'ibm-z')
  QUALIFY row_number() OVER (PARTITION BY account_id, provider, month ORDER BY fetched_at DESC) = 1
), r AS (
  SELECT provider, try_strptime(trim(month) || '-01', '%Y-%m-%d')::DATE AS date, unnest(resources) AS r
  FROM latest
  WHERE regexp_full_match(trim(month), '[0-9]{4}-[0-9]{2}')
)
SELECT provider, date,
       CASE WHEN trim(r.resource_name) <> '' THEN trim(r.resource_name) ELSE COALESCE(trim(r.resource_id), '') END AS service,
       CAST(SUM(CAST(r.billable_cost AS DECIMAL(28, 9))) AS DOUBLE) AS amount, 'USD' AS currency
FROM r
WHERE date IS NOT NULL
GROUP BY ALL
HAVING SUM(CAST(r.billable_cost AS DECIMAL(28, 9))) <> 0
