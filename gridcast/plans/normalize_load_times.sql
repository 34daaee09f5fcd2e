-- Load period text read as UTC instants; unreadable text gives null and ok false.
WITH t AS (
  SELECT *, coalesce(
           try_strptime(regexp_replace(trim(period_start), 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')::timestamp,
           try_strptime(trim(period_start), '%Y-%m-%dT%H:%M:%S'),
           try_strptime(trim(period_start), '%Y-%m-%d %H:%M:%S')) AS ts
  FROM load_feed
)
SELECT area_code, period_start, ts, ts IS NOT NULL AS ok,
       CASE WHEN isnan(load_mw) THEN NULL ELSE load_mw END AS load_mw, published_at
FROM t
