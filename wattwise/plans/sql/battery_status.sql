-- Mode label of every battery-hour from its flags.
WITH sched AS (SELECT DISTINCT * FROM imported_schedules)
SELECT scenario_id, battery_id, slot, charge_flag, discharge_flag, CASE WHEN charge_flag = 0 AND discharge_flag = 0 THEN 'idle'
            WHEN charge_flag > 0 AND discharge_flag = 0 THEN 'charging'
            WHEN charge_flag = 0 AND discharge_flag > 0 THEN 'discharging'
            ELSE 'conflict' END AS status FROM sched
