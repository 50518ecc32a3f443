-- Service class of every scheduled hour with a net demand.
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
  HAVING count(*) FILTER (WHERE role = 'demand') > 0), totals AS (
  SELECT s.scenario_id, s.slot, s.fleet_out_mwh, s.fleet_in_mwh, n.net_mwh
  FROM (SELECT scenario_id, slot,
               sum(greatest(0, (CASE WHEN discharge_flag > 0 THEN coalesce(discharge_mwh, 0) ELSE 0 END
        - CASE WHEN charge_flag > 0 THEN coalesce(charge_mwh, 0) ELSE 0 END))) AS fleet_out_mwh,
               sum(greatest(0, -(CASE WHEN discharge_flag > 0 THEN coalesce(discharge_mwh, 0) ELSE 0 END
        - CASE WHEN charge_flag > 0 THEN coalesce(charge_mwh, 0) ELSE 0 END))) AS fleet_in_mwh
        FROM sched GROUP BY scenario_id, slot) s
  LEFT JOIN net n USING (scenario_id, slot)), classes AS (
  SELECT scenario_id, slot + 1 AS hour_ending,
         CASE WHEN net_mwh > 0 THEN
                CASE WHEN abs(fleet_out_mwh - net_mwh) <= 1e-9 * greatest(1, abs(net_mwh)) THEN 'fully_served'
                     WHEN fleet_out_mwh < net_mwh THEN 'under_served' ELSE 'over_served' END
              WHEN net_mwh < 0 THEN
                CASE WHEN abs(fleet_in_mwh + net_mwh) <= 1e-9 * greatest(1, abs(net_mwh)) THEN 'fully_stored'
                     WHEN fleet_in_mwh < -net_mwh THEN 'partly_stored' ELSE 'infeasible' END
              ELSE CASE WHEN fleet_in_mwh > 1e-9 THEN 'infeasible'
                        WHEN fleet_out_mwh > 1e-9 THEN 'over_served' ELSE 'balanced' END END AS service_class,
         CASE WHEN net_mwh > 0 THEN abs(fleet_out_mwh - net_mwh)
              WHEN net_mwh < 0 THEN abs(fleet_in_mwh + net_mwh)
              ELSE fleet_in_mwh + fleet_out_mwh END AS gap_mwh
  FROM totals WHERE net_mwh IS NOT NULL)
SELECT * FROM classes
