-- Label keys with the gross cost and element count behind each, top 500 by cost.
WITH pairs AS (
  SELECT l.key AS name, cost FROM (SELECT unnest(labels) AS l, cost FROM gcp_billing_export)
), g AS (
  SELECT name, SUM(cost) AS cost, COUNT(*) AS row_count FROM pairs GROUP BY name
)
SELECT name, cost, row_count, CAST(row_number() OVER (ORDER BY cost DESC, name ASC NULLS FIRST) AS INTEGER) AS rank
FROM g
ORDER BY cost DESC, name ASC NULLS FIRST
LIMIT 500
