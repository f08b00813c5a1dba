SELECT gufi, seq, arrival_runway_actual, arrival_runway_actual_time, departure_runway_actual,
       departure_runway_actual_time, gufi_ffs, undelayed_arrival_ramp_transit_time
FROM {dedup_rows} x
