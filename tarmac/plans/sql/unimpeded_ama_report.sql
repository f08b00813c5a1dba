WITH s AS (SELECT *, actual_arrival_ama_taxi_time AS y, "predicted_unimp_AMA_XGB" AS pm, predicted_baseline AS pb,
                  ("unimpeded_AMA" AND NOT missing_core_features AND "predicted_unimp_AMA_XGB" IS NOT NULL) AS used
           FROM {ama_guarded_rows} x),
a AS (
  SELECT "group",
         avg(abs(y - pm)) FILTER (WHERE used) AS m_mae,
         100 * avg(CASE WHEN y <> 0 THEN abs((y - pm) / y) END) FILTER (WHERE used) AS m_mape,
         sqrt(avg((y - pm) * (y - pm)) FILTER (WHERE used)) AS m_rmse,
         avg(CASE WHEN pm < y THEN 1.0 ELSE 0.0 END) AS m_flt,
         avg(abs(y - pb)) FILTER (WHERE used) AS b_mae,
         100 * avg(CASE WHEN y <> 0 THEN abs((y - pb) / y) END) FILTER (WHERE used) AS b_mape,
         sqrt(avg((y - pb) * (y - pb)) FILTER (WHERE used)) AS b_rmse,
         avg(CASE WHEN pb < y THEN 1.0 ELSE 0.0 END) AS b_flt,
         count(*) FILTER (WHERE used) AS n_used
  FROM s GROUP BY "group")
SELECT 'mean_absolute_error_' || "group" AS metric_key, m_mae AS metric_value FROM a WHERE n_used > 0
UNION ALL SELECT 'mean_absolute_percentage_error_' || "group", m_mape FROM a WHERE n_used > 0
UNION ALL SELECT 'rmse_' || "group", m_rmse FROM a WHERE n_used > 0
UNION ALL SELECT 'fraction_less_than_actual_' || "group", m_flt FROM a
UNION ALL SELECT 'baseline_mean_absolute_error_test', b_mae FROM a WHERE "group" = 'test' AND n_used > 0
UNION ALL SELECT 'baseline_mean_absolute_percentage_error_test', b_mape FROM a WHERE "group" = 'test' AND n_used > 0
UNION ALL SELECT 'baseline_rmse_test', b_rmse FROM a WHERE "group" = 'test' AND n_used > 0
UNION ALL SELECT 'baseline_fraction_less_than_actual_test', b_flt FROM a WHERE "group" = 'test'
