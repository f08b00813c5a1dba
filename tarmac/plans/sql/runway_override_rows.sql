-- Flight extract rows with feed runways replaced by matching detections
-- (gufi and both leg flags); movement-area time recomputed, rounded down.
WITH l AS {flight_summary_extract},
r AS (
  SELECT gufi, arrival_runway_actual IS NOT NULL AS isarrival, departure_runway_actual IS NOT NULL AS isdeparture,
         departure_runway_actual AS r_dra, departure_runway_actual_time AS r_drat,
         arrival_runway_actual AS r_ara, arrival_runway_actual_time AS r_arat
  FROM {runway_actuals_extract} x
), j AS (
  SELECT l.* REPLACE (coalesce(r.r_dra, l.departure_runway_actual) AS departure_runway_actual,
                      coalesce(r.r_drat, l.departure_runway_actual_time) AS departure_runway_actual_time,
                      coalesce(r.r_ara, l.arrival_runway_actual) AS arrival_runway_actual,
                      coalesce(r.r_arat, l.arrival_runway_actual_time) AS arrival_runway_actual_time)
  FROM l LEFT JOIN r ON l.gufi = r.gufi AND l.isarrival = r.isarrival AND l.isdeparture = r.isdeparture
)
SELECT j.* REPLACE (floor(date_diff('microsecond', arrival_runway_actual_time, arrival_movement_area_actual_time) / 1e6)::DOUBLE
                    AS actual_arrival_ama_taxi_time)
FROM j
