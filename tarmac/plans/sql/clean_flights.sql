SELECT gufi, seq, acid, carrier, aircraft_type, isarrival, isdeparture, arrival_stand_actual, arrival_runway_actual,
       arrival_runway_actual_time, arrival_movement_area_actual_time, arrival_stand_actual_time,
       arrival_stand_actual_time_orig, departure_stand_actual, departure_runway_actual, departure_stand_actual_time,
       departure_stand_actual_time_orig, departure_movement_area_actual_time, departure_runway_actual_time,
       actual_arrival_ramp_taxi_time, actual_arrival_ama_taxi_time, actual_arrival_total_taxi_time, gufi_ffs,
       undelayed_arrival_ramp_transit_time, undelayed_arrival_ama_transit_time, undelayed_arrival_total_transit_time,
       "group"
FROM {clean_rows} x
