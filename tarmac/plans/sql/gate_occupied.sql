-- Brute force: latest other-flight stand event strictly before landing is an 'in'
-- (all events at that latest instant are 'in').
WITH b AS {impeded_base_rows},
ev AS (
  SELECT gufi, arrival_stand_actual AS stand, arrival_stand_actual_time AS t, 1 AS ord FROM b
   WHERE isarrival AND arrival_stand_actual IS NOT NULL AND arrival_stand_actual_time IS NOT NULL
  UNION ALL
  SELECT gufi, departure_stand_actual, departure_stand_actual_time, 2 FROM b
   WHERE isdeparture AND departure_stand_actual IS NOT NULL AND departure_stand_actual_time IS NOT NULL),
a AS (SELECT gufi, arrival_stand_actual AS stand, arrival_runway_actual_time AS t FROM b WHERE isarrival),
cand AS (SELECT a.gufi, e.t, e.ord FROM a JOIN ev e ON e.stand = a.stand AND e.gufi <> a.gufi AND e.t < a.t),
latest AS (SELECT gufi, max(t) AS mt FROM cand GROUP BY gufi),
res AS (SELECT c.gufi, bool_and(c.ord = 1) AS only_in FROM cand c JOIN latest l ON c.gufi = l.gufi AND c.t = l.mt
        GROUP BY c.gufi)
SELECT a.gufi, CASE WHEN a.stand IS NULL OR a.t IS NULL THEN NULL ELSE coalesce(r.only_in, false) END
         AS gate_occupied_at_landing_proxy
FROM a LEFT JOIN res r ON a.gufi = r.gufi
