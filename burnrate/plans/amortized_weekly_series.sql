-- Weekly spend of monthly-billed providers in 2026 up to 2026-05-10, each month's total spread evenly over its days.
WITH m AS (
  SELECT provider, date_trunc('month', date)::DATE AS month_start, SUM(amount) AS total
  FROM spend_ledger
  WHERE provider IN ('digitalocean', 'ibm-power', 'ibm-z') AND date BETWEEN DATE '2026-01-01' AND DATE '2026-05-10'
  GROUP BY ALL
  HAVING SUM(amount) <> 0
), d AS (
  SELECT provider, CAST(total AS DOUBLE) / day(last_day(month_start)) AS amount,
         unnest(generate_series(month_start, least(last_day(month_start), DATE '2026-05-10'), INTERVAL 1 DAY))::DATE AS day
  FROM m
), g AS (
  SELECT provider, day + CAST((5 - dayofweek(day) + 7) % 7 AS INTEGER) AS week_end, SUM(amount) AS amount
  FROM d GROUP BY ALL
)
SELECT provider, week_end, amount, SUM(amount) OVER (PARTITION BY provider ORDER BY week_end) AS cumulative,
       true AS derived
FROM g
