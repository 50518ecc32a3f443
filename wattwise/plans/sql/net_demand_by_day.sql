-- Daily shortage, surplus and net energy on each scenario's calendar.
WITH RECURSIVE {{all_series}}
{{fleet}}
{{issues}}
{{solve_inputs}}
SELECT n.scenario_id, CAST(s.starts_at + n.slot * INTERVAL 1 HOUR AS DATE) AS day,
       CAST(count(*) AS INTEGER) AS hours, sum(greatest(0, n.net_mwh)) AS shortage_mwh,
       sum(greatest(0, -n.net_mwh)) AS surplus_mwh, sum(n.net_mwh) AS net_mwh
FROM net n JOIN scenarios s USING (scenario_id)
GROUP BY ALL
