SELECT 'unimp_ramp_GBR' AS model, quantile_cont(actual_arrival_ramp_taxi_time, 0.2) AS default_value
  FROM {unimpeded_ramp_dataset} a WHERE "group" = 'train'
UNION ALL
SELECT 'unimp_AMA_XGB', quantile_cont(actual_arrival_ama_taxi_time, 0.5)
  FROM {unimpeded_ama_dataset} b WHERE "group" = 'train' AND "unimpeded_AMA"
UNION ALL
SELECT 'impeded_ama', quantile_cont(actual_arrival_ama_taxi_time, 0.5)
  FROM {impeded_dataset} c WHERE "group" = 'train'
UNION ALL
SELECT 'impeded_ramp', quantile_cont(actual_arrival_ramp_taxi_time, 0.5)
  FROM {impeded_ramp_dataset} d WHERE "group" = 'train'
