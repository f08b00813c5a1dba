-- Unimpeded ramp rows with the runway baseline: 0.2 quantile of training ramp
-- times per runway, the median of those values for unseen or null runways.
WITH d AS {unimpeded_ramp_dataset},
g AS (SELECT arrival_runway_actual, quantile_cont(actual_arrival_ramp_taxi_time, 0.2) AS v
      FROM d WHERE "group" = 'train' AND arrival_runway_actual IS NOT NULL GROUP BY arrival_runway_actual),
m AS (SELECT quantile_cont(v, 0.5) AS dv FROM g)
SELECT d.*, coalesce(g.v, m.dv) AS predicted_baseline
FROM d LEFT JOIN g ON d.arrival_runway_actual = g.arrival_runway_actual CROSS JOIN m
