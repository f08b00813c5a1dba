SELECT hour(b.arrival_runway_actual_time) AS hour_of_day, count(*) AS arrivals,
       quantile_cont(d.actual_arrival_ama_taxi_time, 0.5) AS median_ama,
       quantile_cont(d.actual_arrival_ramp_taxi_time, 0.5) AS median_ramp,
       avg(d.total_flights_on_surface) AS mean_flights_on_surface
FROM {impeded_dataset} d JOIN {impeded_base_rows} b ON d.gufi = b.gufi
GROUP BY 1
