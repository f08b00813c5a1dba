WITH r AS (
  SELECT c."group", c.actual_arrival_total_taxi_time AS y, a.airline_taxi_in_prediction_seconds AS pl,
         a.scheduled_taxi_in_prediction_seconds AS ps
  FROM {attach_estimates} a JOIN {clean_rows} c ON a.gufi = c.gufi
), l AS (
  SELECT 'at_landing' AS estimator, "group", y, pl AS p FROM r
  UNION ALL SELECT 'scheduled', "group", y, ps FROM r
)
SELECT estimator, "group", count(*) AS "rows", avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       quantile_cont(p - y, 0.5) AS median_error, avg(CASE WHEN p < y THEN 1.0 ELSE 0.0 END) AS fraction_below_actual
FROM l WHERE y IS NOT NULL AND p IS NOT NULL GROUP BY estimator, "group"
