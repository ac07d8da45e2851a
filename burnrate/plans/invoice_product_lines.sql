-- Each invoice's gross charge split by product, overages and an unexplained remainder, from its latest summary.
WITH latest AS (
  SELECT * FROM do_invoice_summaries
  QUALIFY row_number() OVER (PARTITION BY invoice_uuid ORDER BY fetched_at DESC) = 1
), s AS (
  SELECT invoice_uuid, product_charges.items AS items,
         COALESCE(TRY_CAST(trim(overages.amount) AS DOUBLE), 0) AS overage,
         COALESCE(TRY_CAST(trim(product_charges.amount) AS DOUBLE), 0)
           + COALESCE(TRY_CAST(trim(overages.amount) AS DOUBLE), 0) AS gross
  FROM latest
), item_rows AS (
  SELECT invoice_uuid, unnest(items) AS i FROM s
), lines AS (
  SELECT invoice_uuid, product, SUM(amount) AS amount FROM (
    SELECT invoice_uuid, CASE WHEN COALESCE(trim(i.name), '') = '' THEN 'Product charges' ELSE trim(i.name) END AS product,
           COALESCE(TRY_CAST(trim(i.amount) AS DOUBLE), 0) AS amount
    FROM item_rows
    UNION ALL
    SELECT invoice_uuid, 'Overages', overage FROM s WHERE overage <> 0
  ) GROUP BY ALL
), other AS (
  SELECT s.invoice_uuid, '(other)' AS product, s.gross - l.line_sum AS amount
  FROM s JOIN (SELECT invoice_uuid, SUM(amount) AS line_sum FROM lines GROUP BY ALL) l ON l.invoice_uuid = s.invoice_uuid
  WHERE abs(s.gross - l.line_sum) > 0.005
)
SELECT invoice_uuid, product, amount FROM lines
UNION ALL
SELECT invoice_uuid, product, amount FROM other
