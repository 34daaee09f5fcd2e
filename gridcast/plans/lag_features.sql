-- Price 1, 2, 3, 24, 48 and 168 rows earlier within each area of the cleaned table.
-- include cleaned_market.sql
SELECT area_code, ts,
  lag(price_eur_mwh, 1) OVER (PARTITION BY area_code ORDER BY ts) AS lag_1h,
  lag(price_eur_mwh, 2) OVER (PARTITION BY area_code ORDER BY ts) AS lag_2h,
  lag(price_eur_mwh, 3) OVER (PARTITION BY area_code ORDER BY ts) AS lag_3h,
  lag(price_eur_mwh, 24) OVER (PARTITION BY area_code ORDER BY ts) AS lag_24h,
  lag(price_eur_mwh, 48) OVER (PARTITION BY area_code ORDER BY ts) AS lag_48h,
  lag(price_eur_mwh, 168) OVER (PARTITION BY area_code ORDER BY ts) AS lag_168h
FROM clean
