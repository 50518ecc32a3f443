-- Every slot of every series; lost and bad values on the line between their good neighbours.
WITH RECURSIVE {{all_series}}
kept AS (
  SELECT scenario_id, role, source, slot,
         CASE WHEN NOT isnan(mwh) AND NOT isinf(mwh) THEN mwh END AS mwh
  FROM series WHERE slot >= 0),
grid AS (
  SELECT scenario_id, role, source, CAST(unnest(range(max(slot) + 1)) AS INTEGER) AS slot
  FROM kept GROUP BY scenario_id, role, source),
placed AS (
  SELECT grid.*, mwh, CASE WHEN mwh IS NOT NULL THEN grid.slot END AS good
  FROM grid LEFT JOIN kept USING (scenario_id, role, source, slot)),
around AS (
  SELECT *, last_value(good IGNORE NULLS) OVER earlier AS j0, last_value(mwh IGNORE NULLS) OVER earlier AS v0,
         first_value(good IGNORE NULLS) OVER later AS j1, first_value(mwh IGNORE NULLS) OVER later AS v1
  FROM placed
  WINDOW earlier AS (PARTITION BY scenario_id, role, source ORDER BY slot ROWS UNBOUNDED PRECEDING),
         later AS (PARTITION BY scenario_id, role, source ORDER BY slot
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT scenario_id, role, source, slot,
       CASE WHEN mwh IS NOT NULL THEN mwh WHEN v0 IS NULL THEN v1 WHEN v1 IS NULL THEN v0
            ELSE v0 + (v1 - v0) * (slot - j0) / (j1 - j0) END AS mwh,
       mwh IS NULL AND (v0 IS NOT NULL OR v1 IS NOT NULL) AS filled
FROM around
