WITH s AS (SELECT * FROM {guarded_baseline_rows} x
           WHERE "group" = 'test' AND NOT missing_core_features AND "predicted_unimp_ramp_GBR" IS NOT NULL
             AND predicted_baseline IS NOT NULL AND undelayed_arrival_ramp_transit_time IS NOT NULL),
a AS (SELECT count(*) AS n,
             avg(greatest(0.2 * (undelayed_arrival_ramp_transit_time - "predicted_unimp_ramp_GBR"),
                          -0.8 * (undelayed_arrival_ramp_transit_time - "predicted_unimp_ramp_GBR"))) AS t,
             avg(CASE WHEN "predicted_unimp_ramp_GBR" < undelayed_arrival_ramp_transit_time THEN 1.0 ELSE 0.0 END) AS f
      FROM s)
SELECT 'STBO_tilted_loss_test' AS metric_key, t AS metric_value FROM a WHERE n > 0
UNION ALL SELECT 'STBO_fraction_less_than_actual_test', f FROM a WHERE n > 0
