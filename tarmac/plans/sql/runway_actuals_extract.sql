-- Runway detections of KQMH (code QMH) in range; arrivals need points on the runway.
SELECT gufi, departure_runway_actual_time, departure_runway_actual,
       arrival_runway_actual_time, arrival_runway_actual
FROM runway_actuals
WHERE (departure_aerodrome_iata_name = 'QMH'
       AND departure_runway_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00')
   OR (arrival_aerodrome_iata_name = 'QMH'
       AND arrival_runway_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'
       AND points_on_runway = true)
