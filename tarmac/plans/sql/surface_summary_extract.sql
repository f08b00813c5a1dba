-- All surface-system columns but the airport, for the KQMH rows in range.
SELECT gufi, isarrival, isdeparture, acid, departure_stand_initial_time,
       departure_aerodrome_icao_name, arrival_aerodrome_icao_name,
       undelayed_arrival_ramp_transit_time, undelayed_arrival_ama_transit_time,
       undelayed_arrival_total_transit_time, departure_stand_actual_time, departure_runway_actual_time,
       arrival_runway_actual_time, arrival_movement_area_actual_time, arrival_stand_actual_time,
       arrival_stand_actual, arrival_runway_actual, arrival_terminal, departure_stand_actual,
       departure_runway_actual, metered_indicator, gate_conflict_at_landing,
       gate_conflict_duration_at_landing, associated_gate_conflict_gufi, flow_at_in, aircraft_type, carrier
FROM surface_summary
WHERE airport = 'KQMH'
  AND ((isdeparture AND departure_runway_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00')
    OR (isarrival AND arrival_stand_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'))
