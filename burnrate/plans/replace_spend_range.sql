-- The ledger with GCP rows dated 2026-04-01 up to 2026-07-01 replaced by fresh net spend per Pacific day and service.
WITH fresh AS (
  SELECT 'gcp' AS provider,
         (usage_start_time AT TIME ZONE 'America/Los_Angeles')::DATE AS date,
         COALESCE(service.description, '') AS service,
         SUM(cost + COALESCE(list_sum(list_transform(
               list_filter(credits, lambda c: c.type IN ('FEE_UTILIZATION_OFFSET', 'COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE',
                                                    'COMMITTED_USAGE_DISCOUNT', 'SUSTAINED_USAGE_DISCOUNT', 'DISCOUNT',
                                                    'SUBSCRIPTION_BENEFIT')),
               lambda c: COALESCE(c.amount, 0))), 0)) AS amount,
         'USD' AS currency
  FROM gcp_billing_export
  WHERE cost_type IS NOT NULL AND cost_type NOT IN ('tax', 'adjustment')
  GROUP BY ALL
)
SELECT provider, date, service, CAST(amount AS DECIMAL(38, 9)) AS amount, currency
FROM spend_ledger
WHERE NOT (provider = 'gcp' AND date >= DATE '2026-04-01' AND date < DATE '2026-07-01')
UNION ALL
SELECT provider, date, service, CAST(amount AS DECIMAL(38, 9)), currency
FROM fresh
WHERE date >= DATE '2026-04-01' AND date < DATE '2026-07-01'
