-- Clean arrivals with stand, runway, three milestones and a total taxi-in time under an hour.
SELECT gufi, arrival_stand_actual, arrival_runway_actual, carrier, actual_arrival_total_taxi_time,
       undelayed_arrival_total_transit_time, "group"
FROM {clean_rows} x
WHERE isarrival AND arrival_runway_actual_time IS NOT NULL AND arrival_movement_area_actual_time IS NOT NULL
  AND arrival_stand_actual_time IS NOT NULL AND arrival_stand_actual IS NOT NULL
  AND arrival_runway_actual IS NOT NULL AND actual_arrival_total_taxi_time > 0 AND actual_arrival_total_taxi_time < 3600
