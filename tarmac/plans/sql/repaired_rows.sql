-- Leg flags cleared where the leg has no milestone time.
SELECT * REPLACE (isarrival AND coalesce(arrival_runway_actual_time, arrival_movement_area_actual_time,
                                         arrival_stand_actual_time) IS NOT NULL AS isarrival,
                  isdeparture AND coalesce(departure_stand_actual_time, departure_movement_area_actual_time,
                                           departure_runway_actual_time) IS NOT NULL AS isdeparture),
       isarrival AND coalesce(arrival_runway_actual_time, arrival_movement_area_actual_time,
                              arrival_stand_actual_time) IS NULL AS arrival_cleared,
       isdeparture AND coalesce(departure_stand_actual_time, departure_movement_area_actual_time,
                                departure_runway_actual_time) IS NULL AS departure_cleared
FROM {fallback_rows} x
