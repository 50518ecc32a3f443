-- Current reading per (scenario, role, source, slot): the latest received.
SELECT scenario_id, role, source, slot, mwh, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id, role, source, slot
                                   ORDER BY received_at DESC) AS rn
      FROM series_points)
WHERE rn = 1
