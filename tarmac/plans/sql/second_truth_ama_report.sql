WITH s AS (SELECT *, undelayed_arrival_ama_transit_time AS t, "predicted_unimp_AMA_XGB" AS pm,
                  ("unimpeded_AMA" AND NOT missing_core_features AND "predicted_unimp_AMA_XGB" IS NOT NULL
                   AND predicted_baseline IS NOT NULL AND undelayed_arrival_ama_transit_time IS NOT NULL) AS used
           FROM {ama_guarded_rows} x WHERE "group" = 'test'),
a AS (SELECT avg(abs(t - pm)) FILTER (WHERE used) AS mae,
             100 * avg(CASE WHEN t <> 0 THEN abs((t - pm) / t) END) FILTER (WHERE used) AS mape,
             sqrt(avg((t - pm) * (t - pm)) FILTER (WHERE used)) AS rmse,
             avg(CASE WHEN pm < t THEN 1.0 ELSE 0.0 END) AS flt,
             count(*) FILTER (WHERE used) AS n_used, count(t) AS n_truth
      FROM s)
SELECT 'STBO_mean_absolute_error_test' AS metric_key, mae AS metric_value FROM a WHERE n_used > 0
UNION ALL SELECT 'STBO_mean_absolute_percentage_error_test', mape FROM a WHERE n_used > 0
UNION ALL SELECT 'STBO_rmse_test', rmse FROM a WHERE n_used > 0
UNION ALL SELECT 'STBO_fraction_less_than_actual_test', flt FROM a WHERE n_truth > 0
