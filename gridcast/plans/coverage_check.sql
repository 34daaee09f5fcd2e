-- Per fetch request: whether a stored entry serves it, and the latest such entry.
WITH m AS (
  SELECT r.request_id, e.entry_id, e.written_at
  FROM fetch_requests r JOIN feed_manifests e
    ON e.feed = r.feed AND lower(trim(e.subject)) = lower(trim(r.subject))
   AND e.range_start <= r.range_start AND e.range_end >= r.range_end
   AND e.variables IS NOT NULL AND len(list_filter(r.variables, lambda v: NOT list_contains(e.variables, v))) = 0
   AND (lower(trim(e.source)) = 'real' OR (lower(trim(e.source)) = 'synthetic' AND r.allow_synthetic))
), best AS (
  SELECT request_id, entry_id FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY written_at DESC, entry_id DESC) AS rn FROM m)
  WHERE rn = 1
)
SELECT r.request_id, b.entry_id IS NOT NULL AS served, b.entry_id
FROM fetch_requests r LEFT JOIN best b ON b.request_id = r.request_id
