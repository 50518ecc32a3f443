-- Surplus left unused by the schedule, per scenario.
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
  LEFT JOIN net n USING (scenario_id, slot))
SELECT scenario_id,
       coalesce(sum(-net_mwh) FILTER (WHERE net_mwh < 0), 0) AS surplus_mwh,
       coalesce(sum(least(fleet_in_mwh, -net_mwh)) FILTER (WHERE net_mwh < 0), 0) AS stored_mwh,
       coalesce(sum(-net_mwh) FILTER (WHERE net_mwh < 0), 0)
         - coalesce(sum(least(fleet_in_mwh, -net_mwh)) FILTER (WHERE net_mwh < 0), 0) AS curtailed_mwh
FROM totals GROUP BY scenario_id
