-- Keys received more than once: versions, first and final value.
WITH v AS (SELECT DISTINCT * FROM series_points),
r AS (SELECT *, row_number() OVER (PARTITION BY scenario_id, role, source, slot ORDER BY received_at) AS first_rank,
             row_number() OVER (PARTITION BY scenario_id, role, source, slot ORDER BY received_at DESC) AS last_rank,
             count(*) OVER (PARTITION BY scenario_id, role, source, slot) AS versions
      FROM v)
SELECT f.scenario_id, f.role, f.source, f.slot, CAST(f.versions AS INTEGER) AS versions,
       f.mwh AS first_mwh, l.mwh AS final_mwh, f.received_at AS first_received_at,
       l.received_at AS final_received_at, f.mwh IS DISTINCT FROM l.mwh AS changed
FROM r f JOIN r l ON f.scenario_id = l.scenario_id AND f.role = l.role AND f.source = l.source
                 AND f.slot = l.slot AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.versions >= 2
