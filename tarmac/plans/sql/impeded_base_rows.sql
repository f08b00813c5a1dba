-- Runway override, first version per flight, fallback and repair; no surface-system join.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY gufi ORDER BY seq NULLS LAST, arrival_runway_actual_time NULLS LAST,
                                 departure_runway_actual_time NULLS LAST) AS rn
    FROM {runway_override_rows} x) y WHERE rn = 1
), f AS (
  SELECT * REPLACE (coalesce(arrival_stand_actual_time, arrival_stand_airline_time) AS arrival_stand_actual_time,
                    coalesce(departure_stand_actual_time, departure_stand_airline_time) AS departure_stand_actual_time)
  FROM d
)
SELECT * REPLACE (isarrival AND coalesce(arrival_runway_actual_time, arrival_movement_area_actual_time,
                                         arrival_stand_actual_time) IS NOT NULL AS isarrival,
                  isdeparture AND coalesce(departure_stand_actual_time, departure_movement_area_actual_time,
                                           departure_runway_actual_time) IS NOT NULL AS isdeparture)
FROM f
