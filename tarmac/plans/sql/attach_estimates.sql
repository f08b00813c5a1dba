SELECT a.gufi, e.arrival_runway_airline_time_at_landing, e.arrival_stand_airline_time_at_landing,
       e.airline_taxi_in_prediction_seconds, s.message_type, s.source_timestamp, s.airline_on_time, s.airline_in_time,
       s.scheduled_taxi_in_prediction_seconds
FROM (SELECT gufi FROM {repaired_rows} x WHERE isarrival) a
LEFT JOIN {estimate_at_landing} e ON a.gufi = e.gufi
LEFT JOIN {first_scheduled_estimate} s ON a.gufi = s.gufi
