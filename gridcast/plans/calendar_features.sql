-- Calendar fields of the cleaned hourly table from the UTC time, with holiday and workday flags.
-- include cleaned_market.sql
, hol AS (
  SELECT DISTINCT a.area_code, h.day FROM areas a JOIN holiday_days h ON h.country_code = a.country_code
)
SELECT c.area_code, c.ts, hour(c.ts) AS hour, isodow(c.ts) - 1 AS day_of_week, month(c.ts) AS month,
       weekofyear(c.ts) AS week_of_year, h.day IS NOT NULL AS is_holiday,
       isodow(c.ts) - 1 < 5 AND h.day IS NULL AS is_workday
FROM clean c LEFT JOIN hol h ON h.area_code = c.area_code AND h.day = CAST(c.ts AS DATE)
