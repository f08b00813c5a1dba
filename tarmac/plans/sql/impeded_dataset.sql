-- Impeded model input (movement-area target).
WITH b AS {impeded_base_rows},
r AS (
  SELECT b.*, c."arr_runway_AMA_count", c."AMA_gate_count", c."dep_stand_AMA_count", c."dep_AMA_runway_count",
         c.total_flights_on_surface, g.gate_occupied_at_landing_proxy,
         e.airline_taxi_in_prediction_seconds, s.scheduled_taxi_in_prediction_seconds,
         date_diff('microsecond', b.arrival_runway_actual_time, b.arrival_stand_actual_time) / 1e6 AS actual_arrival_total_taxi_time,
         CASE WHEN ('0x' || substr(md5('1234:' || b.gufi), 1, 8))::UBIGINT / 4294967296.0 < 0.2
              THEN 'test' ELSE 'train' END AS "group"
  FROM b LEFT JOIN {surface_counts} c ON b.gufi = c.gufi
         LEFT JOIN {gate_occupied} g ON b.gufi = g.gufi
         LEFT JOIN {estimate_at_landing} e ON b.gufi = e.gufi
         LEFT JOIN {first_scheduled_estimate} s ON b.gufi = s.gufi
  WHERE b.isarrival)
SELECT gufi, carrier, aircraft_type, arrival_stand_actual, arrival_runway_actual, "arr_runway_AMA_count",
       "AMA_gate_count", "dep_stand_AMA_count", "dep_AMA_runway_count", total_flights_on_surface,
       gate_occupied_at_landing_proxy, airline_taxi_in_prediction_seconds, scheduled_taxi_in_prediction_seconds,
       actual_arrival_ama_taxi_time, actual_arrival_ramp_taxi_time, actual_arrival_total_taxi_time, "group"
FROM r
WHERE arrival_stand_actual IS NOT NULL AND arrival_runway_actual IS NOT NULL AND actual_arrival_ama_taxi_time > 0
  AND actual_arrival_ramp_taxi_time > 0 AND carrier IS NOT NULL AND aircraft_type IS NOT NULL
  AND "arr_runway_AMA_count" IS NOT NULL AND "AMA_gate_count" IS NOT NULL AND "dep_stand_AMA_count" IS NOT NULL
  AND "dep_AMA_runway_count" IS NOT NULL AND total_flights_on_surface IS NOT NULL
  AND gate_occupied_at_landing_proxy IS NOT NULL
