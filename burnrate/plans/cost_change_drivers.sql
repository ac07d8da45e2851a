-- Cost and usage per project, SKU and unit in April and May 2026, and May's usage at April's price.
WITH charges AS (
  SELECT COALESCE(project.id, '') AS project, COALESCE(sku.description, '') AS sku, COALESCE(usage.unit, '') AS unit,
         strftime((usage_start_time AT TIME ZONE 'America/Los_Angeles')::DATE, '%Y-%m') AS month, COALESCE(usage.amount, 0) AS used,
         cost + COALESCE(list_sum([c.amount FOR c IN credits IF c.type IN ('FEE_UTILIZATION_OFFSET', 'COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE',
           'COMMITTED_USAGE_DISCOUNT', 'SUSTAINED_USAGE_DISCOUNT', 'DISCOUNT', 'SUBSCRIPTION_BENEFIT')]), 0) AS net
  FROM gcp_billing_export
  WHERE cost_type NOT IN ('tax', 'adjustment')
), sums AS (
  SELECT project, sku, unit, COALESCE(SUM(net) FILTER (month = '2026-04'), 0) AS old_cost, COALESCE(SUM(net) FILTER (month = '2026-05'), 0) AS new_cost,
         COALESCE(SUM(used) FILTER (month = '2026-04'), 0) AS old_usage, COALESCE(SUM(used) FILTER (month = '2026-05'), 0) AS new_usage
  FROM charges
  WHERE month IN ('2026-04', '2026-05')
  GROUP BY ALL
)
SELECT *, CASE WHEN old_usage != 0 THEN new_usage * old_cost / old_usage END AS new_usage_at_old_price FROM sums
