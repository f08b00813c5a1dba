-- Clean arrivals with a valid movement-area time, joined to non-null speed fractions.
SELECT c.*, f.fraction_speed_gte_threshold, f.fraction_speed_gte_threshold >= 1.0 AS "unimpeded_AMA"
FROM {clean_rows} c JOIN {speed_fraction} f ON c.gufi = f.gufi
WHERE c.isarrival AND c.arrival_runway_actual_time IS NOT NULL AND c.arrival_movement_area_actual_time IS NOT NULL
  AND c.arrival_stand_actual_time IS NOT NULL AND c.arrival_stand_actual IS NOT NULL
  AND c.arrival_runway_actual IS NOT NULL AND c.actual_arrival_ama_taxi_time > 0
  AND c.actual_arrival_ama_taxi_time < 3600 AND f.fraction_speed_gte_threshold IS NOT NULL
