-- Hourly rows flagged when their UTC date is a holiday of the area's country.
-- include cleaned_market.sql
, hol AS (
  SELECT DISTINCT a.area_code, h.day FROM areas a JOIN holiday_days h ON h.country_code = a.country_code
)
SELECT c.area_code, c.ts, h.day IS NOT NULL AS is_holiday
FROM clean c LEFT JOIN hol h ON h.area_code = c.area_code AND h.day = CAST(c.ts AS DATE)
