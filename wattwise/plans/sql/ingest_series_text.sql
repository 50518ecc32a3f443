-- Every number of each series' latest text submission, slot = its position.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id, role, source
                                              ORDER BY entered_at DESC) AS rn
                 FROM series_text) WHERE rn = 1),
tokens AS (
  SELECT scenario_id, role, source,
         regexp_extract_all(text, '-?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?') AS toks
  FROM latest)
SELECT scenario_id, role, source, CAST(unnest(range(len(toks))) AS INTEGER) AS slot,
       TRY_CAST(unnest(toks) AS DOUBLE) AS mwh
FROM tokens
WHERE len(toks) > 0
