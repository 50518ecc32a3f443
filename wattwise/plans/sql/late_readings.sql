-- Readings received more than 24 hours after their hour ended.
WITH points AS (SELECT DISTINCT * FROM series_points)
SELECT p.scenario_id, p.role, p.source, p.slot, p.mwh, p.received_at,
       (epoch_us(p.received_at) - epoch_us(s.starts_at + (p.slot + 1) * INTERVAL 1 HOUR)) / 3.6e9 AS delay_hours
FROM points p JOIN scenarios s USING (scenario_id)
WHERE (epoch_us(p.received_at) - epoch_us(s.starts_at + (p.slot + 1) * INTERVAL 1 HOUR)) / 3.6e9 > 24
