-- Stand times filled from the airline's, originals kept.
SELECT * REPLACE (coalesce(arrival_stand_actual_time, arrival_stand_airline_time) AS arrival_stand_actual_time,
                  coalesce(departure_stand_actual_time, departure_stand_airline_time) AS departure_stand_actual_time),
       arrival_stand_actual_time AS arrival_stand_actual_time_orig,
       departure_stand_actual_time AS departure_stand_actual_time_orig
FROM {dedup_rows} x
