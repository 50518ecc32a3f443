-- Every breach of the physical rules, one row per rule, battery and slot.
WITH sched AS (SELECT DISTINCT * FROM imported_schedules), series AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id, role, source, slot
                                              ORDER BY received_at DESC) AS rn
                 FROM series_points) WHERE rn = 1),
net AS (
  SELECT scenario_id, slot,
         CASE WHEN count(*) FILTER (WHERE mwh IS NULL) > 0 THEN NULL
              ELSE sum(mwh) FILTER (WHERE role = 'demand')
                   - coalesce(sum(mwh) FILTER (WHERE role <> 'demand'), 0) END AS net_mwh
  FROM series GROUP BY scenario_id, slot
  HAVING count(*) FILTER (WHERE role = 'demand') > 0), forms AS (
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
  FROM fleet),
s AS (
  SELECT x.*, l.capacity_mwh AS c, l.initial_mwh AS a0, l.max_charge_mw AS i,
         l.max_discharge_mw AS o, l.efficiency AS e,
         lead(x.start_mwh) OVER w AS next_start, lead(x.slot) OVER w AS next_slot
  FROM sched x LEFT JOIN limits l USING (scenario_id, battery_id)
  WINDOW w AS (PARTITION BY x.scenario_id, x.battery_id ORDER BY x.slot)),
checks AS (
  SELECT scenario_id, battery_id, slot,
    coalesce(slot = 0 AND abs(start_mwh - a0) > 1e-9 * greatest(1, abs(a0)), false) AS initial_energy,
    coalesce(abs(end_mwh - (start_mwh + e * charge_mwh - discharge_mwh))
               > 1e-9 * greatest(1, abs(start_mwh + e * charge_mwh - discharge_mwh)), false)
      OR coalesce(next_slot = slot + 1 AND abs(end_mwh - next_start) > 1e-9 * greatest(1, abs(next_start)), false)
      AS energy_balance,
    coalesce(charge_mwh > i * charge_flag + 1e-9 * greatest(1, abs(i * charge_flag)), false) AS charge_power,
    coalesce(discharge_mwh > o * discharge_flag + 1e-9 * greatest(1, abs(o * discharge_flag)), false) AS discharge_power,
    coalesce(charge_flag + discharge_flag > 1 + 1e-9, false) AS one_mode,
    coalesce(start_mwh > c + 1e-9 * greatest(1, abs(c)), false)
      OR coalesce(end_mwh > c + 1e-9 * greatest(1, abs(c)), false) AS capacity,
    coalesce(discharge_mwh > start_mwh + 1e-9 * greatest(1, abs(start_mwh)), false) AS stored_energy,
    (start_mwh IS NULL OR start_mwh < 0 OR end_mwh IS NULL OR end_mwh < 0
     OR charge_mwh IS NULL OR charge_mwh < 0 OR discharge_mwh IS NULL OR discharge_mwh < 0
     OR charge_flag NOT IN (0, 1) OR discharge_flag NOT IN (0, 1)) AS domain
  FROM s),
per_row AS (
  SELECT scenario_id, rule, battery_id, slot FROM checks
  UNPIVOT (hit FOR rule IN (initial_energy, energy_balance, charge_power, discharge_power,
                            one_mode, capacity, stored_energy, domain))
  WHERE hit),
surplus AS (
  SELECT c.scenario_id, 'surplus_only' AS rule, CAST(NULL AS INTEGER) AS battery_id, c.slot
  FROM (SELECT scenario_id, slot, sum(charge_mwh) AS charged,
               count(*) FILTER (WHERE charge_mwh IS NULL) AS n_null
        FROM sched GROUP BY scenario_id, slot) c
  JOIN net n USING (scenario_id, slot)
  WHERE c.n_null = 0 AND n.net_mwh IS NOT NULL
    AND c.charged > greatest(0, -n.net_mwh) + 1e-9 * greatest(1, abs(greatest(0, -n.net_mwh))))
SELECT * FROM per_row UNION ALL SELECT * FROM surplus
