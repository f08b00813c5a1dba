-- Unimpeded movement-area rows with the runway baseline (0.2 quantile of all
-- training rows) and that baseline through the guard of the movement-area
-- preset (default: median of unimpeded training rows).
WITH d AS {unimpeded_ama_dataset},
g AS (SELECT arrival_runway_actual, quantile_cont(actual_arrival_ama_taxi_time, 0.2) AS v
      FROM d WHERE "group" = 'train' AND arrival_runway_actual IS NOT NULL GROUP BY arrival_runway_actual),
m AS (SELECT quantile_cont(v, 0.5) AS dv FROM g),
dflt AS (SELECT quantile_cont(actual_arrival_ama_taxi_time, 0.5) AS dd FROM d WHERE "group" = 'train' AND "unimpeded_AMA"),
voc AS (SELECT DISTINCT arrival_runway_actual AS rw FROM d WHERE "group" = 'train' AND arrival_runway_actual IS NOT NULL),
b AS (SELECT d.*, coalesce(g.v, m.dv) AS predicted_baseline
      FROM d LEFT JOIN g ON d.arrival_runway_actual = g.arrival_runway_actual CROSS JOIN m),
r AS (SELECT b.*,
             (arrival_runway_actual IS NULL OR arrival_runway_actual = '' OR arrival_stand_actual IS NULL
              OR arrival_stand_actual = '') AS missing_core_features,
             (arrival_runway_actual IS NULL OR arrival_runway_actual = '' OR arrival_stand_actual IS NULL
              OR arrival_stand_actual = '' OR coalesce(arrival_runway_actual IN ('23', '05', '5', '10L'), false)
              OR coalesce(arrival_runway_actual NOT IN (SELECT rw FROM voc), false)
              OR coalesce(round_even(predicted_baseline, 0) < 0, false)) AS guarded
      FROM b)
SELECT r.*, CASE WHEN guarded THEN dflt.dd ELSE round_even(predicted_baseline, 0) END AS "predicted_unimp_AMA_XGB"
FROM r CROSS JOIN dflt
