-- The first input to mend of every scenario.
WITH RECURSIVE {{all_series}}
{{fleet}}
lengths AS (
  SELECT scenario_id, role, source, count(*) AS length FROM series GROUP BY ALL),
demand AS (
  SELECT scenario_id, max(length) AS n FROM lengths WHERE role = 'demand' GROUP BY ALL),
refusals AS (
  SELECT scenario_id, 1 AS place, 'no_demand' AS refusal, CAST(NULL AS INTEGER) AS battery_id
  FROM scenarios WHERE scenario_id NOT IN (SELECT scenario_id FROM demand)
  UNION ALL
  SELECT scenario_id, 2, 'length_mismatch', NULL FROM lengths JOIN demand USING (scenario_id)
  WHERE role = 'supply' AND length <> n
  UNION ALL
  SELECT scenario_id, 3, 'no_batteries', NULL FROM scenarios WHERE scenario_id NOT IN (SELECT scenario_id FROM fleet)
  UNION ALL
  SELECT scenario_id, 4, 'bad_capacity', battery_id FROM fleet WHERE capacity_mwh IS NULL OR isnan(capacity_mwh) OR capacity_mwh = 0
  UNION ALL
  SELECT scenario_id, 5, 'bad_level', battery_id FROM fleet WHERE initial_level IS NULL OR isnan(initial_level) OR initial_level = 0
  UNION ALL
  SELECT scenario_id, 6, 'bad_charge_hours', battery_id FROM fleet WHERE charge_hours IS NULL OR isnan(charge_hours) OR charge_hours <= 0
  UNION ALL
  SELECT scenario_id, 7, 'bad_discharge_hours', battery_id FROM fleet
  WHERE discharge_hours IS NULL OR isnan(discharge_hours) OR discharge_hours <= 0),
first AS (
  SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY battery_id NULLS FIRST, place) AS rn FROM refusals)
SELECT scenario_id, refusal, battery_id
FROM scenarios LEFT JOIN (SELECT * FROM first WHERE rn = 1) USING (scenario_id)
