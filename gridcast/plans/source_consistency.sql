-- Per ingest batch: real, synthetic and unknown entries, verdict and gate.
WITH s AS (SELECT batch_id, lower(trim(source)) AS s FROM feed_manifests),
c AS (
  SELECT batch_id, count(*) FILTER (WHERE s = 'real') AS n_real,
         count(*) FILTER (WHERE s = 'synthetic') AS n_synthetic,
         count(*) FILTER (WHERE s IS NULL OR s NOT IN ('real', 'synthetic')) AS n_unknown
  FROM s GROUP BY batch_id
)
SELECT *, CASE WHEN n_real > 0 AND n_synthetic > 0 THEN 'mixed' WHEN n_real > 0 THEN 'real'
               WHEN n_synthetic > 0 THEN 'synthetic' ELSE 'unknown' END AS verdict,
       NOT (n_real > 0 AND n_synthetic > 0) AS passes
FROM c
