-- Trailing-mean price now minus the trailing mean n rows earlier, per order and window.
-- include cleaned_market.sql
, sm AS (
  SELECT area_code, ts,
    avg(price_eur_mwh) OVER (PARTITION BY area_code ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
    avg(price_eur_mwh) OVER (PARTITION BY area_code ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS s6,
    avg(price_eur_mwh) OVER (PARTITION BY area_code ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS s12
  FROM clean
)
SELECT area_code, ts,
  s3 - lag(s3, 1) OVER (PARTITION BY area_code ORDER BY ts) AS price_eur_mwh_diff_1_w3,
  s6 - lag(s6, 1) OVER (PARTITION BY area_code ORDER BY ts) AS price_eur_mwh_diff_1_w6,
  s12 - lag(s12, 1) OVER (PARTITION BY area_code ORDER BY ts) AS price_eur_mwh_diff_1_w12,
  s3 - lag(s3, 2) OVER (PARTITION BY area_code ORDER BY ts) AS price_eur_mwh_diff_2_w3,
  s6 - lag(s6, 2) OVER (PARTITION BY area_code ORDER BY ts) AS price_eur_mwh_diff_2_w6,
  s12 - lag(s12, 2) OVER (PARTITION BY area_code ORDER BY ts) AS price_eur_mwh_diff_2_w12
FROM sm
