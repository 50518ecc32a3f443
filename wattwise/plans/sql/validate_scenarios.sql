-- Every issue of every scenario.
WITH RECURSIVE {{all_series}}
{{fleet}}
{{issues}}
{{solve_inputs}}
SELECT * FROM issues
