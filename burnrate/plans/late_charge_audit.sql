-- Cost of each usage month as known at its end, at its close a month later, and finally.
WITH charges AS (
  SELECT 'gcp' AS cloud, date_trunc('month', (usage_start_time AT TIME ZONE 'America/Los_Angeles')::DATE) AS m, export_time AS known,
         cost + COALESCE(list_sum([c.amount FOR c IN credits IF c.type IN ('FEE_UTILIZATION_OFFSET', 'COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE',
           'COMMITTED_USAGE_DISCOUNT', 'SUSTAINED_USAGE_DISCOUNT', 'DISCOUNT', 'SUBSCRIPTION_BENEFIT')]), 0) AS amount
  FROM gcp_billing_export
  WHERE cost_type NOT IN ('tax', 'adjustment')
), gcp AS (
  SELECT cloud, m, SUM(amount) FILTER (known < (m + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC') AS a,
         SUM(amount) FILTER (known < (m + INTERVAL 2 MONTH)::TIMESTAMP AT TIME ZONE 'UTC') AS b, SUM(amount) AS c
  FROM charges GROUP BY ALL
), items AS (
  SELECT DISTINCT *, date_trunc('month', (usage_start AT TIME ZONE 'UTC')::DATE) AS m FROM aws_line_items
), moments AS (
  SELECT DISTINCT m, k, CASE k WHEN 3 THEN TIMESTAMPTZ '9999-01-01 00:00:00+00'
    ELSE (m + to_months(k::INTEGER))::TIMESTAMP AT TIME ZONE 'UTC' END AS cutoff FROM items, range(1, 4) t(k)
), latest AS (
  SELECT moments.m AS moment_month, k, i.*
  FROM moments JOIN items i ON i.bill_delivered_at < cutoff
  QUALIFY bill_delivered_at = max(bill_delivered_at) OVER (PARTITION BY moments.m, k, line_item_id)
), aws AS (
  SELECT 'aws' AS cloud, m, SUM(metrics['UnblendedCost']) FILTER (k = 1) AS a, SUM(metrics['UnblendedCost']) FILTER (k = 2) AS b,
         SUM(metrics['UnblendedCost']) FILTER (k = 3) AS c
  FROM latest
  WHERE m = moment_month AND record_type NOT IN ('Refund', 'Credit') AND metrics['UnblendedCost'] IS NOT NULL
  GROUP BY ALL
)
SELECT cloud, strftime(m, '%Y-%m') AS month, COALESCE(a, 0)::DOUBLE AS known_at_month_end, COALESCE(b, 0)::DOUBLE AS known_at_close,
       COALESCE(c, 0)::DOUBLE AS final, abs(COALESCE(b, 0)::DOUBLE - COALESCE(c, 0)::DOUBLE) < 0.005 AS settled
FROM (FROM gcp UNION ALL FROM aws)
