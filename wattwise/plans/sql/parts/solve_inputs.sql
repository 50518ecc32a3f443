-- Valid scenarios with their net demand, battery limits and fleets.
valid AS (
  SELECT scenario_id FROM scenarios WHERE scenario_id NOT IN (SELECT scenario_id FROM issues)),
net AS (
  SELECT scenario_id, slot,
         sum(mwh) FILTER (WHERE role = 'demand') - coalesce(sum(mwh) FILTER (WHERE role <> 'demand'), 0)
           AS net_mwh
  FROM series WHERE scenario_id IN (SELECT scenario_id FROM valid)
  GROUP BY scenario_id, slot HAVING count(*) FILTER (WHERE role = 'demand') > 0),
limits AS (
  SELECT scenario_id, battery_id, capacity_mwh, initial_level * capacity_mwh AS initial_mwh,
         capacity_mwh / charge_hours AS max_charge_mw, capacity_mwh / discharge_hours AS max_discharge_mw,
         efficiency
  FROM fleet WHERE scenario_id IN (SELECT scenario_id FROM valid)),
route AS (
  SELECT scenario_id, count(*) AS n_batteries,
         bool_and(coalesce(initial_mwh >= 0 AND initial_mwh <= capacity_mwh, false)) AS feasible
  FROM limits GROUP BY ALL)
