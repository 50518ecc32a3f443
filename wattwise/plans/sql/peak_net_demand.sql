-- Earliest hour of the largest and of the smallest net demand.
WITH RECURSIVE {{all_series}}
{{fleet}}
{{issues}}
{{solve_inputs}}
SELECT scenario_id,
       CAST(arg_min(slot, (-net_mwh, slot)) AS INTEGER) AS peak_slot, max(net_mwh) AS peak_net_mwh,
       CAST(arg_min(slot, (net_mwh, slot)) AS INTEGER) AS trough_slot, min(net_mwh) AS trough_net_mwh
FROM net GROUP BY scenario_id
