-- Shortage and surplus parts of net demand; both NULL when net demand is NULL.
WITH series AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id, role, source, slot
                                              ORDER BY received_at DESC) AS rn
                 FROM series_points) WHERE rn = 1),
net AS (
  SELECT scenario_id, slot,
         CASE WHEN count(*) FILTER (WHERE mwh IS NULL) > 0 THEN NULL
              ELSE sum(mwh) FILTER (WHERE role = 'demand')
                   - coalesce(sum(mwh) FILTER (WHERE role <> 'demand'), 0) END AS net_mwh
  FROM series GROUP BY scenario_id, slot
  HAVING count(*) FILTER (WHERE role = 'demand') > 0)
SELECT scenario_id, slot,
       CASE WHEN net_mwh IS NULL THEN NULL WHEN net_mwh > 0 THEN net_mwh ELSE 0.0 END AS shortage_mwh,
       CASE WHEN net_mwh IS NULL THEN NULL WHEN net_mwh < 0 THEN -net_mwh ELSE 0.0 END AS surplus_mwh
FROM net
