-- Whole days to the next and since the last holiday of the area's country.
-- include cleaned_market.sql
, hol AS (
  SELECT DISTINCT a.area_code, h.day FROM areas a JOIN holiday_days h ON h.country_code = a.country_code
)
SELECT c.area_code, c.ts,
       (SELECT min(date_diff('day', CAST(c.ts AS DATE), h.day)) FROM hol h
         WHERE h.area_code = c.area_code AND h.day >= CAST(c.ts AS DATE)) AS days_to_next_holiday,
       (SELECT min(date_diff('day', h.day, CAST(c.ts AS DATE))) FROM hol h
         WHERE h.area_code = c.area_code AND h.day <= CAST(c.ts AS DATE)) AS days_since_last_holiday
FROM clean c
