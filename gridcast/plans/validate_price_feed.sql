-- Per area: rows, null prices, repeated times, off-grid times, rows out of arrival order.
WITH o AS (
  SELECT *, lag(delivery_start) OVER (PARTITION BY area_code ORDER BY published_at, delivery_start) AS prev
  FROM price_feed
), r AS (
  SELECT area_code, count(*) AS rows,
         count(*) FILTER (WHERE price_eur_mwh IS NULL OR isnan(price_eur_mwh)) AS null_prices,
         count(*) - count(DISTINCT delivery_start) AS duplicate_times,
         count(*) FILTER (WHERE date_trunc('hour', delivery_start) <> delivery_start) AS off_grid,
         count(*) FILTER (WHERE prev IS NOT NULL AND delivery_start <= prev) AS unordered
  FROM o GROUP BY area_code
)
SELECT *, null_prices = 0 AND duplicate_times = 0 AND off_grid = 0 AND unordered = 0 AS passes FROM r
