WITH a AS (SELECT gufi, arrival_runway_actual_time, arrival_stand_actual_time FROM {clean_rows} c
           WHERE isarrival AND arrival_runway_actual_time IS NOT NULL),
t AS (SELECT DISTINCT a.gufi FROM a JOIN surface_positions p ON p.gufi = a.gufi
      WHERE p.system_id = 'ASDEX' AND p."timestamp" > a.arrival_runway_actual_time
        AND (a.arrival_stand_actual_time IS NULL OR p."timestamp" <= a.arrival_stand_actual_time))
SELECT CAST(a.arrival_runway_actual_time AS DATE) AS day, count(*) AS arrivals, count(t.gufi) AS tracked,
       count(t.gufi)::DOUBLE / count(*) AS share
FROM a LEFT JOIN t ON a.gufi = t.gufi GROUP BY 1
