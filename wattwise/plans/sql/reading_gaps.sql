-- Missing slot ranges inside each received series.
WITH s AS (SELECT DISTINCT scenario_id, role, source, slot FROM series_points),
g AS (SELECT *, lag(slot) OVER (PARTITION BY scenario_id, role, source ORDER BY slot) AS prev FROM s)
SELECT scenario_id, role, source, coalesce(prev + 1, 0) AS gap_start, slot - 1 AS gap_end,
       slot - coalesce(prev + 1, 0) AS missing
FROM g WHERE slot > coalesce(prev + 1, 0)
