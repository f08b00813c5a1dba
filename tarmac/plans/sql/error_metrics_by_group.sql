WITH b AS (SELECT "group", actual_arrival_ramp_taxi_time AS y, predicted_baseline AS p FROM {group_baseline_rows} x)
SELECT "group", count(*) AS "rows",
       avg(abs(y - p)) AS mae,
       100 * avg(CASE WHEN y <> 0 THEN abs((y - p) / y) END) AS mape,
       100 * quantile_cont(CASE WHEN y <> 0 THEN abs((y - p) / y) END, 0.5) AS median_ape,
       100 * avg(CASE WHEN y IS NULL OR p IS NULL THEN NULL WHEN abs(y - p) < 1 THEN 1.0 ELSE 0.0 END) AS percent_within_1,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(greatest(0.2 * (y - p), -0.8 * (y - p))) AS pinball_loss,
       avg(CASE WHEN p < y THEN 1.0 ELSE 0.0 END) AS fraction_below_actual
FROM b GROUP BY "group"
