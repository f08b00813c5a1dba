-- Post-landing speed fraction (>= 4 knots) per KQMH arrival and surveillance system.
WITH flights AS (
  SELECT gufi, arrival_runway_actual_time FROM flight_summary
  WHERE arrival_aerodrome_icao_name = 'KQMH'
    AND arrival_stand_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'
), pairs AS (
  SELECT p.gufi, p.system_id, p.position_speed
  FROM surface_positions p JOIN flights f ON p.gufi = f.gufi
  WHERE p."timestamp" > f.arrival_runway_actual_time
    AND p."timestamp" > TIMESTAMP '2026-02-28 23:00:00' AND p."timestamp" < TIMESTAMP '2026-03-29 01:00:00'
)
SELECT gufi, system_id, count(position_speed) AS samples,
       CASE WHEN count(position_speed) = 0 THEN NULL
            ELSE sum(CASE WHEN position_speed >= 4 THEN 1 ELSE 0 END)::DOUBLE / count(position_speed) END
         AS fraction_speed_gte_threshold
FROM pairs GROUP BY gufi, system_id
