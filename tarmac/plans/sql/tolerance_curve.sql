WITH b AS (SELECT "group", abs(actual_arrival_ramp_taxi_time - predicted_baseline) AS e FROM {group_baseline_rows} x)
SELECT "group",
  100 * avg(CASE WHEN e IS NULL THEN NULL WHEN e < 30 THEN 1.0 ELSE 0.0 END) AS percent_within_30,
  100 * avg(CASE WHEN e IS NULL THEN NULL WHEN e < 60 THEN 1.0 ELSE 0.0 END) AS percent_within_60,
  100 * avg(CASE WHEN e IS NULL THEN NULL WHEN e < 90 THEN 1.0 ELSE 0.0 END) AS percent_within_90,
  100 * avg(CASE WHEN e IS NULL THEN NULL WHEN e < 120 THEN 1.0 ELSE 0.0 END) AS percent_within_120,
  100 * avg(CASE WHEN e IS NULL THEN NULL WHEN e < 150 THEN 1.0 ELSE 0.0 END) AS percent_within_150,
  100 * avg(CASE WHEN e IS NULL THEN NULL WHEN e < 180 THEN 1.0 ELSE 0.0 END) AS percent_within_180,
  100 * avg(CASE WHEN e IS NULL THEN NULL WHEN e < 210 THEN 1.0 ELSE 0.0 END) AS percent_within_210,
  100 * avg(CASE WHEN e IS NULL THEN NULL WHEN e < 240 THEN 1.0 ELSE 0.0 END) AS percent_within_240,
  100 * avg(CASE WHEN e IS NULL THEN NULL WHEN e < 270 THEN 1.0 ELSE 0.0 END) AS percent_within_270,
  100 * avg(CASE WHEN e IS NULL THEN NULL WHEN e < 300 THEN 1.0 ELSE 0.0 END) AS percent_within_300
FROM b GROUP BY "group"
