-- Shortage and unserved energy per day after single-battery dispatch.
WITH RECURSIVE {{all_series}}
{{fleet}}
{{issues}}
{{solve_inputs}},
single AS (
  SELECT l.* FROM limits l
  
  WHERE l.scenario_id IN (SELECT scenario_id FROM route WHERE n_batteries = 1 AND feasible)),
steps AS (
  SELECT n.scenario_id, n.slot, n.net_mwh AS d, b.battery_id,
         b.capacity_mwh AS c, b.initial_mwh AS a0,
         b.max_charge_mw AS i, b.max_discharge_mw AS o,
         b.efficiency AS e
  FROM net n JOIN single b USING (scenario_id)),
walk AS (
  SELECT scenario_id, -1 AS slot, CAST(NULL AS DOUBLE) AS d, CAST(NULL AS DOUBLE) AS start_mwh,
         CAST(0 AS DOUBLE) AS charge_mwh, CAST(0 AS DOUBLE) AS discharge_mwh,
         CAST(a0 AS DOUBLE) AS end_mwh
  FROM steps WHERE slot = 0
  UNION ALL
  SELECT s.scenario_id, s.slot, s.d, w.end_mwh,
         CASE WHEN s.d < 0 AND s.e > 0 THEN least(s.i, -s.d, (s.c - w.end_mwh) / s.e) ELSE CAST(0 AS DOUBLE) END,
         CASE WHEN s.d > 0 THEN least(s.o, s.d, w.end_mwh) ELSE CAST(0 AS DOUBLE) END,
         w.end_mwh + s.e * (CASE WHEN s.d < 0 AND s.e > 0 THEN least(s.i, -s.d, (s.c - w.end_mwh) / s.e)
                                 ELSE CAST(0 AS DOUBLE) END)
                   - (CASE WHEN s.d > 0 THEN least(s.o, s.d, w.end_mwh) ELSE CAST(0 AS DOUBLE) END)
  FROM walk w JOIN steps s ON s.scenario_id = w.scenario_id AND s.slot = w.slot + 1),
sched AS (
  SELECT w.*, b.battery_id FROM walk w JOIN single b ON b.scenario_id = w.scenario_id
  WHERE w.slot >= 0)
SELECT w.scenario_id, CAST(s.starts_at + w.slot * INTERVAL 1 HOUR AS DATE) AS day,
       CAST(count(*) AS INTEGER) AS hours, sum(greatest(0, w.d)) AS shortage_mwh,
       sum(greatest(0, w.d - w.discharge_mwh)) AS unserved_mwh
FROM sched w JOIN scenarios s USING (scenario_id)
GROUP BY ALL
