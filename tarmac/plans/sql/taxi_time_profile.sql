SELECT arrival_runway_actual, terminal, count(*) AS flights,
       quantile_cont(actual_arrival_ama_taxi_time, 0.5) AS median_ama,
       quantile_cont(actual_arrival_ama_taxi_time, 0.8) AS p80_ama,
       quantile_cont(actual_arrival_ramp_taxi_time, 0.5) AS median_ramp,
       quantile_cont(actual_arrival_ramp_taxi_time, 0.8) AS p80_ramp
FROM {profile_rows} p GROUP BY arrival_runway_actual, terminal
