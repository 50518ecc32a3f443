-- Latest form per battery, each field read as its leading number.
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
  FROM forms)
SELECT * FROM parsed
