-- Every issue of every scenario.
per_slot AS (
  SELECT scenario_id, role, source, slot, count(*) AS n FROM series GROUP BY ALL),
per_series AS (
  SELECT scenario_id, role, source, sum(n) AS length, count(*) AS distinct_slots,
         min(slot) AS lo, max(slot) AS hi
  FROM per_slot GROUP BY ALL),
demand_len AS (
  SELECT scenario_id, max(length) AS dlen FROM per_series WHERE role = 'demand' GROUP BY ALL),
issues AS (
  SELECT scenario_id, 'no_demand' AS rule, CAST(NULL AS INTEGER) AS battery_id,
         CAST(NULL AS VARCHAR) AS source, CAST(NULL AS INTEGER) AS slot,
         CAST(NULL AS DOUBLE) AS observed, CAST(NULL AS DOUBLE) AS allowed
  FROM scenarios WHERE scenario_id NOT IN (SELECT scenario_id FROM demand_len)
  UNION ALL
  SELECT p.scenario_id, 'length_mismatch', NULL, p.source, NULL, p.length, d.dlen
  FROM per_series p JOIN demand_len d USING (scenario_id)
  WHERE p.role = 'supply' AND p.length <> d.dlen
    AND p.scenario_id IN (SELECT scenario_id FROM scenarios)
  UNION ALL
  SELECT scenario_id, 'bad_slots', NULL, source, NULL, length, hi + 1 FROM per_series
  WHERE (lo <> 0 OR hi <> length - 1 OR distinct_slots <> length)
    AND scenario_id IN (SELECT scenario_id FROM scenarios)
  UNION ALL
  SELECT scenario_id, 'bad_value', NULL, source, slot, NULL, NULL FROM series
  WHERE (mwh IS NULL OR isnan(mwh) OR isinf(mwh)) AND scenario_id IN (SELECT scenario_id FROM scenarios)
  UNION ALL
  SELECT scenario_id, 'no_batteries', NULL, NULL, NULL, NULL, NULL FROM scenarios
  WHERE scenario_id NOT IN (SELECT scenario_id FROM fleet)
  UNION ALL
  SELECT scenario_id, 'bad_capacity', battery_id, NULL, NULL, NULL, NULL FROM fleet
  WHERE scenario_id IN (SELECT scenario_id FROM scenarios) AND (capacity_mwh IS NULL OR isnan(capacity_mwh) OR capacity_mwh = 0)
  UNION ALL
  SELECT scenario_id, 'bad_level', battery_id, NULL, NULL, NULL, NULL FROM fleet
  WHERE scenario_id IN (SELECT scenario_id FROM scenarios) AND (initial_level IS NULL OR isnan(initial_level))
  UNION ALL
  SELECT scenario_id, 'bad_charge_hours', battery_id, NULL, NULL, NULL, NULL FROM fleet
  WHERE scenario_id IN (SELECT scenario_id FROM scenarios) AND (charge_hours IS NULL OR isnan(charge_hours) OR NOT charge_hours > 0)
  UNION ALL
  SELECT scenario_id, 'bad_discharge_hours', battery_id, NULL, NULL, NULL, NULL FROM fleet
  WHERE scenario_id IN (SELECT scenario_id FROM scenarios) AND (discharge_hours IS NULL OR isnan(discharge_hours) OR NOT discharge_hours > 0)
  UNION ALL
  SELECT scenario_id, 'bad_efficiency', battery_id, NULL, NULL, NULL, NULL FROM fleet
  WHERE scenario_id IN (SELECT scenario_id FROM scenarios) AND (efficiency IS NULL OR isnan(efficiency) OR efficiency < 0 OR efficiency > 1)
),
