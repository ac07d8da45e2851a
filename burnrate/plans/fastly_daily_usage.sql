-- Daily CDN bandwidth in GB over all services; a point refetched on several pages keeps its latest value.
WITH pts AS (
  SELECT service_id, fetched_at, unnest(data) AS p FROM fastly_stats WHERE status = 'success'
), latest AS (
  SELECT service_id, p.start_time AS start_time, p.bandwidth AS bandwidth
  FROM pts
  QUALIFY row_number() OVER (PARTITION BY service_id, p.start_time ORDER BY fetched_at DESC) = 1
)
SELECT 'fastly' AS provider, (to_timestamp(start_time) AT TIME ZONE 'UTC')::DATE AS date, '' AS service,
       SUM(COALESCE(bandwidth, 0)) / 1e9 AS amount, 'GB' AS currency
FROM latest
GROUP BY ALL
