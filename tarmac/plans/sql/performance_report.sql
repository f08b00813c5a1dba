WITH s AS (SELECT * FROM {guarded_baseline_rows} x WHERE NOT missing_core_features AND "predicted_unimp_ramp_GBR" IS NOT NULL),
a AS (
  SELECT "group",
         avg(greatest(0.2 * (actual_arrival_ramp_taxi_time - "predicted_unimp_ramp_GBR"),
                      -0.8 * (actual_arrival_ramp_taxi_time - "predicted_unimp_ramp_GBR"))) AS mt,
         avg(CASE WHEN "predicted_unimp_ramp_GBR" < actual_arrival_ramp_taxi_time THEN 1.0 ELSE 0.0 END) AS mf,
         avg(greatest(0.2 * (actual_arrival_ramp_taxi_time - predicted_baseline),
                      -0.8 * (actual_arrival_ramp_taxi_time - predicted_baseline))) AS bt,
         avg(CASE WHEN predicted_baseline < actual_arrival_ramp_taxi_time THEN 1.0 ELSE 0.0 END) AS bf
  FROM s GROUP BY "group")
SELECT 'tilted_loss_' || "group" AS metric_key, mt AS metric_value FROM a
UNION ALL SELECT 'fraction_less_than_actual_' || "group", mf FROM a
UNION ALL SELECT 'baseline_tilted_loss_' || "group", bt FROM a WHERE "group" = 'test'
UNION ALL SELECT 'baseline_fraction_less_than_actual_' || "group", bf FROM a WHERE "group" = 'test'
