-- Shortage and surplus per valid scenario without storage.
WITH RECURSIVE {{all_series}}
{{fleet}}
{{issues}}
{{solve_inputs}}
SELECT scenario_id, sum(greatest(0, net_mwh)) AS shortage_mwh, sum(greatest(0, -net_mwh)) AS surplus_mwh,
       CAST(count(*) FILTER (WHERE net_mwh > 0) AS INTEGER) AS shortage_hours,
       CAST(count(*) FILTER (WHERE net_mwh < 0) AS INTEGER) AS surplus_hours
FROM net GROUP BY scenario_id
