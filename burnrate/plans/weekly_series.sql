-- Saturday-to-Friday weekly spend of daily-billed providers in 2026 up to 2026-05-10, keyed by the Friday.
WITH w AS (
  SELECT provider, date + CAST((5 - dayofweek(date) + 7) % 7 AS INTEGER) AS week_end, amount
  FROM spend_ledger
  WHERE provider IN ('gcp', 'aws', 'azure', 'fastly') AND date BETWEEN DATE '2026-01-01' AND DATE '2026-05-10'
), g AS (
  SELECT provider, week_end, CAST(SUM(amount) AS DOUBLE) AS amount FROM w GROUP BY ALL
)
SELECT provider, week_end, amount, SUM(amount) OVER (PARTITION BY provider ORDER BY week_end) AS cumulative,
       false AS derived
FROM g
