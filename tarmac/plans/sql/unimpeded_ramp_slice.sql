SELECT "group", arrival_runway_actual, count(*) AS "rows", any_value(predicted_baseline) AS baseline,
       avg(greatest(0.2 * (actual_arrival_ramp_taxi_time - predicted_baseline),
                    -0.8 * (actual_arrival_ramp_taxi_time - predicted_baseline))) AS pinball_loss,
       avg(CASE WHEN predicted_baseline < actual_arrival_ramp_taxi_time THEN 1.0 ELSE 0.0 END) AS fraction_below_actual
FROM {group_baseline_rows} b GROUP BY "group", arrival_runway_actual
