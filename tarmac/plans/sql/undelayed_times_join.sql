SELECT gufi, seq, gufi_ffs, undelayed_arrival_ramp_transit_time, undelayed_arrival_ama_transit_time,
       undelayed_arrival_total_transit_time
FROM {undelayed_join_rows} x
