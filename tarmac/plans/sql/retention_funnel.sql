-- Rows kept by each step of the unimpeded movement-area chain.
WITH c AS (
  SELECT c.*, f.fraction_speed_gte_threshold AS frac
  FROM {clean_rows} c LEFT JOIN (SELECT * FROM {speed_fraction} s WHERE fraction_speed_gte_threshold IS NOT NULL) f
    ON c.gufi = f.gufi
), s AS (
  SELECT count(*) AS n0,
         count(*) FILTER (WHERE isarrival) AS n1,
         count(*) FILTER (WHERE isarrival AND arrival_runway_actual_time IS NOT NULL
                          AND arrival_movement_area_actual_time IS NOT NULL AND arrival_stand_actual_time IS NOT NULL) AS n2,
         count(*) FILTER (WHERE isarrival AND arrival_runway_actual_time IS NOT NULL
                          AND arrival_movement_area_actual_time IS NOT NULL AND arrival_stand_actual_time IS NOT NULL
                          AND arrival_stand_actual IS NOT NULL AND arrival_runway_actual IS NOT NULL) AS n3,
         count(*) FILTER (WHERE isarrival AND arrival_runway_actual_time IS NOT NULL
                          AND arrival_movement_area_actual_time IS NOT NULL AND arrival_stand_actual_time IS NOT NULL
                          AND arrival_stand_actual IS NOT NULL AND arrival_runway_actual IS NOT NULL
                          AND actual_arrival_ama_taxi_time > 0 AND actual_arrival_ama_taxi_time < 3600) AS n4,
         count(*) FILTER (WHERE isarrival AND arrival_runway_actual_time IS NOT NULL
                          AND arrival_movement_area_actual_time IS NOT NULL AND arrival_stand_actual_time IS NOT NULL
                          AND arrival_stand_actual IS NOT NULL AND arrival_runway_actual IS NOT NULL
                          AND actual_arrival_ama_taxi_time > 0 AND actual_arrival_ama_taxi_time < 3600
                          AND frac IS NOT NULL) AS n5,
         count(*) FILTER (WHERE isarrival AND arrival_runway_actual_time IS NOT NULL
                          AND arrival_movement_area_actual_time IS NOT NULL AND arrival_stand_actual_time IS NOT NULL
                          AND arrival_stand_actual IS NOT NULL AND arrival_runway_actual IS NOT NULL
                          AND actual_arrival_ama_taxi_time > 0 AND actual_arrival_ama_taxi_time < 3600
                          AND frac >= 1.0) AS n6
  FROM c
)
SELECT step, step_order, rows_in, rows_out, CASE WHEN rows_in = 0 THEN NULL ELSE rows_out::DOUBLE / rows_in END AS share
FROM (
  SELECT 'only_arrivals' AS step, 1 AS step_order, n0 AS rows_in, n1 AS rows_out FROM s
  UNION ALL SELECT 'require_times', 2, n1, n2 FROM s
  UNION ALL SELECT 'require_stand_runway', 3, n2, n3 FROM s
  UNION ALL SELECT 'valid_ama_time', 4, n3, n4 FROM s
  UNION ALL SELECT 'attach_speed_fraction', 5, n4, n5 FROM s
  UNION ALL SELECT 'unimpeded', 6, n5, n6 FROM s) t
