SELECT gufi, arrival_stand_actual, arrival_runway_actual, carrier, actual_arrival_ama_taxi_time,
       fraction_speed_gte_threshold, "unimpeded_AMA", undelayed_arrival_ama_transit_time, "group"
FROM {unimpeded_ama_rows} x
