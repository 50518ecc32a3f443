-- Single-battery unserved energy with the battery scaled by k.
WITH RECURSIVE {{all_series}}
{{fleet}}
{{issues}}
{{solve_inputs}},
single AS (
  SELECT l.*, m.k FROM limits l
  CROSS JOIN (SELECT CAST(unnest([0.25, 0.5, 1.0, 2.0, 4.0]) AS DOUBLE) AS k) m
  WHERE l.scenario_id IN (SELECT scenario_id FROM route WHERE n_batteries = 1 AND feasible)),
steps AS (
  SELECT n.scenario_id, n.slot, n.net_mwh AS d, b.battery_id, k,
         b.capacity_mwh * b.k AS c, b.initial_mwh * b.k AS a0,
         b.max_charge_mw * b.k AS i, b.max_discharge_mw * b.k AS o,
         b.efficiency AS e
  FROM net n JOIN single b USING (scenario_id)),
walk AS (
  SELECT scenario_id, k, -1 AS slot, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DOUBLE) AS start_mwh,
         CAST(0 AS DOUBLE) AS charge_mwh, CAST(0 AS DOUBLE) AS discharge_mwh,
         CAST(a0 AS DOUBLE) AS end_mwh
  FROM steps WHERE slot = 0
  UNION ALL
  SELECT s.scenario_id, s.k, s.slot, s.d, w.end_mwh,
         CASE WHEN s.d < 0 AND s.e > 0 THEN least(s.i, -s.d, (s.c - w.end_mwh) / s.e) ELSE CAST(0 AS DOUBLE) END,
         CASE WHEN s.d > 0 THEN least(s.o, s.d, w.end_mwh) ELSE CAST(0 AS DOUBLE) END,
         w.end_mwh + s.e * (CASE WHEN s.d < 0 AND s.e > 0 THEN least(s.i, -s.d, (s.c - w.end_mwh) / s.e)
                                 ELSE CAST(0 AS DOUBLE) END)
                   - (CASE WHEN s.d > 0 THEN least(s.o, s.d, w.end_mwh) ELSE CAST(0 AS DOUBLE) END)
  FROM walk w JOIN steps s ON s.scenario_id = w.scenario_id AND s.slot = w.slot + 1 AND s.k = w.k),
sched AS (
  SELECT w.*, b.battery_id FROM walk w JOIN single b ON b.scenario_id = w.scenario_id AND b.k = w.k
  WHERE w.slot >= 0)
SELECT scenario_id, CAST(k AS DOUBLE) AS k, sum(greatest(0, d - discharge_mwh)) AS unserved_mwh
FROM sched GROUP BY ALL
