-- Runs of consecutive slots with equal flag pairs, per battery.
WITH sched AS (SELECT DISTINCT * FROM imported_schedules),
marked AS (
  SELECT *, CASE WHEN lag(slot) OVER w = slot - 1
                  AND lag(charge_flag) OVER w IS NOT DISTINCT FROM charge_flag
                  AND lag(discharge_flag) OVER w IS NOT DISTINCT FROM discharge_flag
                 THEN 0 ELSE 1 END AS new_run
  FROM sched WINDOW w AS (PARTITION BY scenario_id, battery_id ORDER BY slot)),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY scenario_id, battery_id ORDER BY slot
                               ROWS UNBOUNDED PRECEDING) AS run
  FROM marked)
SELECT scenario_id, battery_id, min(slot) AS start_hour, max(slot) + 1 AS end_hour,
       min(CASE WHEN charge_flag = 0 AND discharge_flag = 0 THEN 'idle'
            WHEN charge_flag > 0 AND discharge_flag = 0 THEN 'charging'
            WHEN charge_flag = 0 AND discharge_flag > 0 THEN 'discharging'
            ELSE 'conflict' END) AS status
FROM runs GROUP BY scenario_id, battery_id, run
