-- Runway baseline through the guard of the ramp preset: default is the 0.2
-- quantile of training ramp times; excluded runways 23, 05, 5, 10L.
WITH b AS {group_baseline_rows},
d AS (SELECT quantile_cont(actual_arrival_ramp_taxi_time, 0.2) AS dv FROM b WHERE "group" = 'train'),
v AS (SELECT DISTINCT arrival_runway_actual AS rw FROM b WHERE "group" = 'train' AND arrival_runway_actual IS NOT NULL),
g AS (
  SELECT b.*,
         (b.arrival_runway_actual IS NULL OR b.arrival_runway_actual = '' OR b.arrival_stand_actual IS NULL
          OR b.arrival_stand_actual = '') AS missing_core_features,
         round_even(b.predicted_baseline, 0) AS rounded,
         b.arrival_runway_actual IN ('23', '05', '5', '10L') AS excluded,
         b.arrival_runway_actual NOT IN (SELECT rw FROM v) AS unseen
  FROM b)
SELECT g.* EXCLUDE (rounded, excluded, unseen),
       (missing_core_features OR coalesce(excluded, false) OR coalesce(unseen, false) OR coalesce(rounded < 0, false)) AS guarded,
       CASE WHEN (missing_core_features OR coalesce(excluded, false) OR coalesce(unseen, false) OR coalesce(rounded < 0, false))
            THEN d.dv ELSE rounded END AS "predicted_unimp_ramp_GBR"
FROM g CROSS JOIN d
