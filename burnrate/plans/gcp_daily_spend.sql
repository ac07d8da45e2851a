-- Net GCP cost per Pacific day and service: cost plus committed-use and savings credits, without tax and adjustments.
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
