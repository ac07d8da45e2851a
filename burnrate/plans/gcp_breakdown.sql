-- Net and gross GCP cost per Pacific day, project and CI job label, without tax and adjustments.
SELECT (usage_start_time AT TIME ZONE 'America/Los_Angeles')::DATE AS date,
       COALESCE(project.id, '') AS key1,
       COALESCE((list_filter(labels, lambda l: l.key = 'prow_k8s_io_job'))[1].value, '') AS key2,
       CAST(NULL AS VARCHAR) AS key3,
       SUM(cost + COALESCE(list_sum(list_transform(
             list_filter(credits, lambda c: c.type IN ('FEE_UTILIZATION_OFFSET', 'COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE',
                                                       'COMMITTED_USAGE_DISCOUNT', 'SUSTAINED_USAGE_DISCOUNT',
                                                       'DISCOUNT', 'SUBSCRIPTION_BENEFIT')),
             lambda c: COALESCE(c.amount, 0))), 0)) AS net,
       SUM(cost) AS gross
FROM gcp_billing_export
WHERE cost_type IS NOT NULL AND cost_type NOT IN ('tax', 'adjustment')
GROUP BY 1, 2, 3, 4
