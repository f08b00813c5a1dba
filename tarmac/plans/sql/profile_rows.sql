-- Clean arrivals with all milestones, stand and runway, with their terminal.
SELECT *, CASE WHEN regexp_extract(arrival_stand_actual, '^[A-Za-z]+', 0) <> ''
               THEN regexp_extract(arrival_stand_actual, '^[A-Za-z]+', 0)
               WHEN regexp_extract(arrival_stand_actual, '[0-9]', 0) <> ''
               THEN regexp_extract(arrival_stand_actual, '[0-9]', 0) END AS terminal
FROM {clean_rows} c
WHERE isarrival AND arrival_runway_actual_time IS NOT NULL AND arrival_movement_area_actual_time IS NOT NULL
  AND arrival_stand_actual_time IS NOT NULL AND arrival_stand_actual IS NOT NULL AND arrival_runway_actual IS NOT NULL
