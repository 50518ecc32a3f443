-- Channel, size and readiness of every scenario.
WITH RECURSIVE {{all_series}}
{{fleet}}
{{issues}}
{{solve_inputs}}
SELECT s.scenario_id, c.channel, CAST(coalesce(c.n_series, 0) AS INTEGER) AS n_series,
       CAST(CASE WHEN c.n_demand > 0 THEN c.n_demand END AS INTEGER) AS n_slots,
       CAST(coalesce(f.n, 0) AS INTEGER) AS n_batteries, coalesce(i.n, 0) AS n_issues,
       coalesce(i.n, 0) = 0 AS ready
FROM scenarios s
LEFT JOIN (SELECT scenario_id, any_value(channel) AS channel,
                  count(DISTINCT (role, source)) AS n_series,
                  count(*) FILTER (WHERE role = 'demand') AS n_demand
           FROM series GROUP BY ALL) c USING (scenario_id)
LEFT JOIN (SELECT scenario_id, count(*) AS n FROM fleet GROUP BY ALL) f USING (scenario_id)
LEFT JOIN (SELECT scenario_id, count(*) AS n FROM issues GROUP BY ALL) i USING (scenario_id)
