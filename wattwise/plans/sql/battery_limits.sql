-- Initial energy and power limits of every battery of the fleet.
WITH forms AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id, battery_id
                                              ORDER BY edited_at DESC) AS rn
                 FROM battery_forms) WHERE rn = 1),
parsed AS (
  SELECT scenario_id, battery_id,
         TRY_CAST(nullif(regexp_extract(capacity, '^[\s\pZ]*([+-]?(?:Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))', 1), '') AS DOUBLE) AS capacity_mwh,
         TRY_CAST(nullif(regexp_extract(level, '^[\s\pZ]*([+-]?(?:Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))', 1), '') AS DOUBLE) AS initial_level,
         TRY_CAST(nullif(regexp_extract(charge_hours, '^[\s\pZ]*([+-]?(?:Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))', 1), '') AS DOUBLE) AS charge_hours,
         TRY_CAST(nullif(regexp_extract(discharge_hours, '^[\s\pZ]*([+-]?(?:Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))', 1), '') AS DOUBLE) AS discharge_hours,
         TRY_CAST(nullif(regexp_extract(efficiency, '^[\s\pZ]*([+-]?(?:Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))', 1), '') AS DOUBLE) AS efficiency
  FROM forms),
fleet AS (
  SELECT *, 'form' AS origin FROM parsed
  UNION ALL
  SELECT DISTINCT scenario_id, battery_id, capacity_mwh, initial_level,
         CASE WHEN max_charge_mw = 0 THEN NULL ELSE capacity_mwh / max_charge_mw END,
         CASE WHEN max_discharge_mw = 0 THEN NULL ELSE capacity_mwh / max_discharge_mw END,
         efficiency, 'rating'
  FROM battery_ratings),
limits AS (
  SELECT scenario_id, battery_id, capacity_mwh, initial_level * capacity_mwh AS initial_mwh,
         CASE WHEN charge_hours = 0 THEN NULL ELSE capacity_mwh / charge_hours END AS max_charge_mw,
         CASE WHEN discharge_hours = 0 THEN NULL ELSE capacity_mwh / discharge_hours END AS max_discharge_mw,
         efficiency
  FROM fleet)
SELECT * FROM limits
