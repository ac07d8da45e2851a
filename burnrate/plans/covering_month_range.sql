-- The whole-month window [start, end) covering the DigitalOcean monthly spend rows; no row when there are none.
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
), all_lines AS (
  SELECT invoice_uuid, product, amount FROM lines
  UNION ALL
  SELECT invoice_uuid, product, amount FROM other
), has AS (
  SELECT DISTINCT invoice_uuid FROM all_lines
), inv AS (
  SELECT invoice_uuid, trim(invoice_uuid) AS uuid,
         try_strptime(trim(invoice_period) || '-01', '%Y-%m-%d')::DATE AS date,
         COALESCE(TRY_CAST(trim(amount) AS DOUBLE), 0) AS invoice_amount
  FROM do_invoices
  WHERE NOT is_preview AND regexp_full_match(trim(invoice_period), '[0-9]{4}-[0-9]{2}')
), j AS (
  SELECT inv.*, s.gross, h.invoice_uuid IS NOT NULL AS has_lines,
         inv.uuid = '' OR s.gross IS NULL AS blank_or_missing
  FROM inv LEFT JOIN s ON s.invoice_uuid = inv.invoice_uuid LEFT JOIN has h ON h.invoice_uuid = inv.invoice_uuid
  WHERE inv.date IS NOT NULL
), spend AS (
  SELECT date, '' AS service, CASE WHEN blank_or_missing THEN invoice_amount ELSE gross END AS amount
  FROM j WHERE blank_or_missing OR NOT has_lines
  UNION ALL
  SELECT j.date, l.product, l.amount
  FROM j JOIN all_lines l ON l.invoice_uuid = j.invoice_uuid
  WHERE NOT j.blank_or_missing AND j.has_lines AND l.amount <> 0
), monthly AS (
  SELECT date FROM spend GROUP BY date
)
SELECT date_trunc('month', MIN(date))::DATE AS start, (date_trunc('month', MAX(date)) + INTERVAL 1 MONTH)::DATE AS "end"
FROM monthly
HAVING COUNT(*) > 0
