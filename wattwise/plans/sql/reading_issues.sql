-- Current readings that are missing, NaN or infinite.
WITH current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id, role, source, slot
                                              ORDER BY received_at DESC) AS rn FROM series_points)
  WHERE rn = 1)
SELECT scenario_id, role, source, slot,
       CASE WHEN mwh IS NULL THEN 'null' WHEN isnan(mwh) THEN 'nan' ELSE 'infinite' END AS kind,
       received_at
FROM current WHERE mwh IS NULL OR isnan(mwh) OR isinf(mwh)
