-- Energy moving against the status, or a flag on while energy is flat.
WITH sched AS (SELECT DISTINCT * FROM imported_schedules),
s AS (
  SELECT scenario_id, battery_id, slot, charge_flag, discharge_flag, CASE WHEN charge_flag = 0 AND discharge_flag = 0 THEN 'idle'
            WHEN charge_flag > 0 AND discharge_flag = 0 THEN 'charging'
            WHEN charge_flag = 0 AND discharge_flag > 0 THEN 'discharging'
            ELSE 'conflict' END AS status,
         end_mwh - start_mwh AS delta, 1e-9 * greatest(1, abs(start_mwh)) AS eps
  FROM sched WHERE end_mwh IS NOT NULL)
SELECT scenario_id, battery_id, slot,
       CASE WHEN (delta > eps AND status IN ('idle', 'discharging'))
              OR (delta < -eps AND status IN ('idle', 'charging')) THEN 'contradiction'
            ELSE 'slack_flag' END AS rule,
       status
FROM s
WHERE (delta > eps AND status IN ('idle', 'discharging'))
   OR (delta < -eps AND status IN ('idle', 'charging'))
   OR (abs(delta) <= eps AND (charge_flag > 0 OR discharge_flag > 0))
