-- Mean absolute residual by five quantile bins of the actual price (distinct, right-closed edges).
-- Built on the cleaned hourly table and the seasonal-naive (season 168) validation forecast
-- (train before 2023-12-31, validation before 2024-06-30).
-- include cleaned_market.sql
, s AS (
  SELECT area_code, ts, price_eur_mwh AS y,
         CASE WHEN ts < TIMESTAMP '2023-12-31' THEN 'train'
              WHEN ts < TIMESTAMP '2024-06-30' THEN 'val' ELSE 'test' END AS split
  FROM clean
), tr AS (
  SELECT area_code, ts, y, row_number() OVER (PARTITION BY area_code ORDER BY ts DESC) AS rev,
         count(*) OVER (PARTITION BY area_code) AS n
  FROM s WHERE split = 'train'
), hist AS (
  SELECT area_code, y, least(168, n) - rev AS idx, least(168, n) AS len FROM tr WHERE rev <= 168
), hl AS (SELECT DISTINCT area_code, len FROM hist
), va AS (
  SELECT area_code, ts, y, row_number() OVER (PARTITION BY area_code ORDER BY ts) - 1 AS i
  FROM s WHERE split = 'val'
), pred AS (
  SELECT va.area_code, va.ts, va.y AS actual, coalesce(h.y, 0.0) AS prediction
  FROM va LEFT JOIN hl ON hl.area_code = va.area_code
  LEFT JOIN hist h ON h.area_code = va.area_code AND h.idx = va.i % hl.len
)
, q AS (
  SELECT area_code, list_sort(list_distinct(quantile_cont(actual, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges
  FROM pred GROUP BY area_code
), binned AS (
  SELECT p.area_code, p.actual, p.prediction, q.edges,
         greatest(len(list_filter(q.edges, lambda e: e < p.actual)), 1) AS bin
  FROM pred p JOIN q ON q.area_code = p.area_code WHERE len(q.edges) >= 2
)
SELECT area_code, CAST(bin AS INTEGER) AS bin, edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge,
       avg(abs(actual - prediction)) AS mean_abs_residual, count(*) AS count
FROM binned GROUP BY area_code, bin, edges
