-- Brute-force pairwise count of other flights' open segments at each landing.
WITH p AS (SELECT gufi, arrival_runway_actual_time AS t FROM {impeded_base_rows} b
           WHERE isarrival AND arrival_runway_actual_time IS NOT NULL),
iv AS {surface_intervals},
c AS (
  SELECT p.gufi,
         count(iv.kind) FILTER (WHERE iv.kind = 'arr_runway_AMA') AS "arr_runway_AMA_count",
         count(iv.kind) FILTER (WHERE iv.kind = 'AMA_gate') AS "AMA_gate_count",
         count(iv.kind) FILTER (WHERE iv.kind = 'dep_stand_AMA') AS "dep_stand_AMA_count",
         count(iv.kind) FILTER (WHERE iv.kind = 'dep_AMA_runway') AS "dep_AMA_runway_count"
  FROM p LEFT JOIN iv ON iv.gufi <> p.gufi AND iv.s <= p.t AND p.t < iv.e
  GROUP BY p.gufi)
SELECT *, "arr_runway_AMA_count" + "AMA_gate_count" + "dep_stand_AMA_count" + "dep_AMA_runway_count"
          AS total_flights_on_surface
FROM c
