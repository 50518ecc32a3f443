-- Energy through each battery, losses, cycles and hours per mode.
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
  FROM battery_ratings),
agg AS (
  SELECT scenario_id, battery_id,
         sum(coalesce(charge_mwh, 0)) AS charged_mwh,
         sum(coalesce(discharge_mwh, 0)) AS discharged_mwh,
         CAST(count(*) FILTER (WHERE CASE WHEN charge_flag = 0 AND discharge_flag = 0 THEN 'idle'
            WHEN charge_flag > 0 AND discharge_flag = 0 THEN 'charging'
            WHEN charge_flag = 0 AND discharge_flag > 0 THEN 'discharging'
            ELSE 'conflict' END = 'idle') AS INTEGER) AS idle_hours,
         CAST(count(*) FILTER (WHERE CASE WHEN charge_flag = 0 AND discharge_flag = 0 THEN 'idle'
            WHEN charge_flag > 0 AND discharge_flag = 0 THEN 'charging'
            WHEN charge_flag = 0 AND discharge_flag > 0 THEN 'discharging'
            ELSE 'conflict' END = 'charging') AS INTEGER) AS charging_hours,
         CAST(count(*) FILTER (WHERE CASE WHEN charge_flag = 0 AND discharge_flag = 0 THEN 'idle'
            WHEN charge_flag > 0 AND discharge_flag = 0 THEN 'charging'
            WHEN charge_flag = 0 AND discharge_flag > 0 THEN 'discharging'
            ELSE 'conflict' END = 'discharging') AS INTEGER) AS discharging_hours,
         CAST(count(*) FILTER (WHERE CASE WHEN charge_flag = 0 AND discharge_flag = 0 THEN 'idle'
            WHEN charge_flag > 0 AND discharge_flag = 0 THEN 'charging'
            WHEN charge_flag = 0 AND discharge_flag > 0 THEN 'discharging'
            ELSE 'conflict' END = 'conflict') AS INTEGER) AS conflict_hours
  FROM sched GROUP BY scenario_id, battery_id)
SELECT a.scenario_id, a.battery_id, a.charged_mwh, a.discharged_mwh,
       (1 - f.efficiency) * a.charged_mwh AS loss_mwh,
       CASE WHEN f.capacity_mwh <> 0 THEN a.discharged_mwh / f.capacity_mwh END AS cycles,
       a.idle_hours, a.charging_hours, a.discharging_hours, a.conflict_hours
FROM agg a LEFT JOIN fleet f USING (scenario_id, battery_id)
