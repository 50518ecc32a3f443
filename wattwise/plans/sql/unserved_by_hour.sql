-- Unserved demand per slot after the schedule's deliveries.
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
  HAVING count(*) FILTER (WHERE role = 'demand') > 0), by_hour AS (
  SELECT n.scenario_id, n.slot,
         CASE WHEN n.net_mwh IS NULL THEN NULL
              ELSE greatest(0, n.net_mwh - coalesce(d.delivered, 0)) END AS unserved_mwh
  FROM net n
  LEFT JOIN (SELECT scenario_id, slot, sum(coalesce(discharge_mwh, 0)) AS delivered
             FROM sched GROUP BY scenario_id, slot) d USING (scenario_id, slot)
  WHERE n.scenario_id IN (SELECT scenario_id FROM sched))
SELECT * FROM by_hour
