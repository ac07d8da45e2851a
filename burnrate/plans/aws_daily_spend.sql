-- Unblended cost per UTC day and service from the latest delivery of each line item, without refunds and credits.
WITH latest AS (
  SELECT DISTINCT *
  FROM aws_line_items
  QUALIFY bill_delivered_at = max(bill_delivered_at) OVER (PARTITION BY line_item_id)
)
SELECT 'aws' AS provider, (usage_start AT TIME ZONE 'UTC')::DATE AS date, service,
       CAST(SUM(metrics['UnblendedCost']) AS DECIMAL(38, 9)) AS amount, COALESCE(MIN(unit), 'USD') AS currency
FROM latest
WHERE record_type NOT IN ('Refund', 'Credit')
GROUP BY ALL
HAVING COUNT(metrics['UnblendedCost']) > 0
