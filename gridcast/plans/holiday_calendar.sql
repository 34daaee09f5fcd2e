-- Statutory holidays for the price feed's years padded by one year: fixed dates plus Easter
-- Sunday (Gregorian computus), Easter Monday, Pentecost Sunday and Corpus Christi.
WITH span AS (
  SELECT year(min(delivery_start)) - 1 AS y0, year(max(delivery_start)) + 1 AS y1 FROM price_feed
), years AS (
  SELECT unnest(range(y0, y1 + 1)) AS y FROM span
), e AS (
  SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM years
), e2 AS (
  SELECT *, b // 4 AS d, b % 4 AS ee, (b + 8) // 25 AS f FROM e
), e3 AS (
  SELECT *, (b - f + 1) // 3 AS g FROM e2
), e4 AS (
  SELECT *, (19 * a + b - d - g + 15) % 30 AS h, c // 4 AS i, c % 4 AS k FROM e3
), e5 AS (
  SELECT *, (32 + 2 * ee + 2 * i - h - k) % 7 AS l FROM e4
), e6 AS (
  SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM e5
), easter AS (
  SELECT y, make_date(y, CAST((h + l - 7 * m + 114) // 31 AS INTEGER), CAST((h + l - 7 * m + 114) % 31 + 1 AS INTEGER)) AS es FROM e6
), days AS (
  SELECT make_date(y, 1, 1) AS day FROM years UNION ALL
  SELECT make_date(y, 1, 6) FROM years UNION ALL
  SELECT make_date(y, 5, 1) FROM years UNION ALL
  SELECT make_date(y, 5, 3) FROM years UNION ALL
  SELECT make_date(y, 8, 15) FROM years UNION ALL
  SELECT make_date(y, 11, 1) FROM years UNION ALL
  SELECT make_date(y, 11, 11) FROM years UNION ALL
  SELECT make_date(y, 12, 25) FROM years UNION ALL
  SELECT make_date(y, 12, 26) FROM years UNION ALL
  SELECT es FROM easter UNION ALL
  SELECT es + 1 FROM easter UNION ALL
  SELECT es + 49 FROM easter UNION ALL
  SELECT es + 60 FROM easter
)
SELECT DISTINCT day FROM days
