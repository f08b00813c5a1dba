SELECT gufi, arrival_stand_actual_time, arrival_stand_actual_time_orig, departure_stand_actual_time,
       departure_stand_actual_time_orig, actual_arrival_ramp_taxi_time
FROM {fallback_rows} x
