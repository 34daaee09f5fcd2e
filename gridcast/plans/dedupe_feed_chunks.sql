-- One generation row per unit and hour: highest chunk, latest publication, highest value;
-- rows tied on all three keep the highest area code, then the highest type text.
SELECT unit_id, ts, area_code, psr_type, generation_mw, chunk_no, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id, ts
            ORDER BY chunk_no DESC, published_at DESC, generation_mw DESC NULLS LAST,
                     area_code DESC, psr_type DESC) AS rn
  FROM unit_generation) WHERE rn = 1
