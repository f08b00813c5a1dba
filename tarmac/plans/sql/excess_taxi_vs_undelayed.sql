SELECT arrival_runway_actual, count(*) AS flights,
       avg(actual_arrival_ama_taxi_time - undelayed_arrival_ama_transit_time) AS mean_excess_ama,
       avg(actual_arrival_ramp_taxi_time - undelayed_arrival_ramp_transit_time) AS mean_excess_ramp,
       avg(CASE WHEN actual_arrival_ama_taxi_time - undelayed_arrival_ama_transit_time IS NULL THEN NULL
                WHEN actual_arrival_ama_taxi_time - undelayed_arrival_ama_transit_time > 60 THEN 1.0 ELSE 0.0 END)
         AS share_ama_over_60
FROM {clean_rows} c WHERE isarrival AND gufi_ffs IS NOT NULL GROUP BY arrival_runway_actual
