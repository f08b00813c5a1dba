SELECT gufi, seq, isarrival, isdeparture, arrival_runway_actual, arrival_runway_actual_time,
       departure_runway_actual, departure_runway_actual_time, actual_arrival_ama_taxi_time,
       actual_arrival_ramp_taxi_time
FROM {runway_override_rows} x
