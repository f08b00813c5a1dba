-- Flight records of KQMH, 2026-03-01 .. 2026-03-29 (inclusive), with leg flags,
-- one resource per family and the two arrival segment durations in seconds.
SELECT gufi, seq, acid, carrier, aircraft_type, departure_stand_initial_time,
       departure_aerodrome_icao_name, arrival_aerodrome_icao_name,
       coalesce(arrival_aerodrome_icao_name = 'KQMH', false) AS isarrival,
       coalesce(departure_aerodrome_icao_name = 'KQMH', false) AS isdeparture,
       coalesce(arrival_stand_actual, arrival_stand_user, arrival_stand_airline) AS arrival_stand_actual,
       arrival_stand_actual_time, arrival_stand_airline_time,
       coalesce(arrival_spot_actual, arrival_spot_user, arrival_spot_airline) AS arrival_spot_actual,
       arrival_movement_area_actual_time,
       coalesce(arrival_runway_actual, arrival_runway_user, arrival_runway_assigned, arrival_runway_airline) AS arrival_runway_actual,
       arrival_runway_actual_time,
       coalesce(departure_stand_actual, departure_stand_user, departure_stand_airline) AS departure_stand_actual,
       departure_stand_actual_time, departure_stand_airline_time,
       coalesce(departure_spot_actual, departure_spot_user, departure_spot_airline) AS departure_spot_actual,
       departure_movement_area_actual_time,
       coalesce(departure_runway_actual, departure_runway_user, departure_runway_assigned, departure_runway_airline) AS departure_runway_actual,
       departure_runway_actual_time,
       date_diff('microsecond', arrival_movement_area_actual_time, arrival_stand_actual_time) / 1e6 AS actual_arrival_ramp_taxi_time,
       date_diff('microsecond', arrival_runway_actual_time, arrival_movement_area_actual_time) / 1e6 AS actual_arrival_ama_taxi_time
FROM flight_summary
WHERE (departure_aerodrome_icao_name = 'KQMH'
       AND departure_runway_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00')
   OR (arrival_aerodrome_icao_name = 'KQMH'
       AND (arrival_stand_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'
            OR arrival_runway_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'
            OR arrival_movement_area_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'))
