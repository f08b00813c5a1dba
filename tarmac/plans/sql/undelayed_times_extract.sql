-- Undelayed arrival times of the KQMH surface system with their six match keys.
SELECT gufi, isarrival, isdeparture, acid, departure_stand_initial_time,
       departure_aerodrome_icao_name, arrival_aerodrome_icao_name,
       undelayed_arrival_ramp_transit_time, undelayed_arrival_ama_transit_time,
       undelayed_arrival_total_transit_time
FROM surface_summary
WHERE airport = 'KQMH'
  AND ((isdeparture AND departure_runway_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00')
    OR (isarrival AND arrival_stand_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'))
