-- The ledger with daily CDN usage upserted: each incoming day replaces every stored copy of its key.
WITH pts AS (
  SELECT service_id, fetched_at, unnest(data) AS p FROM fastly_stats WHERE status = 'success'
), latest AS (
  SELECT service_id, p.start_time AS start_time, p.bandwidth AS bandwidth
  FROM pts
  QUALIFY row_number() OVER (PARTITION BY service_id, p.start_time ORDER BY fetched_at DESC) = 1
), incoming AS (
  SELECT 'fastly' AS provider, (to_timestamp(start_time) AT TIME ZONE 'UTC')::DATE AS date, '' AS service,
         SUM(COALESCE(bandwidth, 0)) / 1e9 AS amount, 'GB' AS currency
  FROM latest
  GROUP BY ALL
)
SELECT provider, date, service, CAST(amount AS DECIMAL(38, 9)) AS amount, currency
FROM spend_ledger l
WHERE NOT EXISTS (SELECT 1 FROM incoming i
                  WHERE i.provider = l.provider AND i.date = l.date AND i.service = COALESCE(l.service, ''))
UNION ALL
SELECT provider, date, service, CAST(amount AS DECIMAL(38, 9)), currency FROM incoming
