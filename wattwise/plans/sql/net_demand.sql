-- Demand less the sum of supplies per slot with a demand row; NULL if any value is NULL.
WITH series AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id, role, source, slot
                                              ORDER BY received_at DESC) AS rn
                 FROM series_points) WHERE rn = 1)
SELECT scenario_id, slot,
       CASE WHEN count(*) FILTER (WHERE mwh IS NULL) > 0 THEN NULL
            ELSE sum(mwh) FILTER (WHERE role = 'demand')
                 - coalesce(sum(mwh) FILTER (WHERE role <> 'demand'), 0) END AS net_mwh
FROM series
GROUP BY scenario_id, slot
HAVING count(*) FILTER (WHERE role = 'demand') > 0
