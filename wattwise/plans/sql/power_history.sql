-- Signed grid-side power per battery and hour ending.
WITH sched AS (SELECT DISTINCT * FROM imported_schedules)
SELECT scenario_id, battery_id, slot + 1 AS hour_ending, (CASE WHEN discharge_flag > 0 THEN coalesce(discharge_mwh, 0) ELSE 0 END
        - CASE WHEN charge_flag > 0 THEN coalesce(charge_mwh, 0) ELSE 0 END) AS power_mw FROM sched
