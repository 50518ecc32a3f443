-- Stored energy at instants 0..n and its share of capacity.
WITH sched AS (SELECT DISTINCT * FROM imported_schedules), forms AS (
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
  FROM battery_ratings), history AS (
  SELECT h.scenario_id, h.battery_id, h.hour, h.stored_mwh, f.capacity_mwh,
         CASE WHEN f.capacity_mwh <> 0 THEN h.stored_mwh / f.capacity_mwh END AS level
  FROM (SELECT scenario_id, battery_id, 0 AS hour, start_mwh AS stored_mwh FROM sched WHERE slot = 0
        UNION ALL
        SELECT scenario_id, battery_id, slot + 1, end_mwh FROM sched) h
  LEFT JOIN fleet f USING (scenario_id, battery_id))
SELECT scenario_id, battery_id, hour, stored_mwh, level FROM history
