-- Brute-force open segments at every quarter hour of the range, all flights.
WITH g AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-01 00:00:00', TIMESTAMP '2026-03-29 00:00:00',
                                         INTERVAL 15 MINUTE)) AS t),
iv AS {surface_intervals},
c AS (
  SELECT g.t,
         count(iv.kind) FILTER (WHERE iv.kind = 'arr_runway_AMA') AS "arr_runway_AMA",
         count(iv.kind) FILTER (WHERE iv.kind = 'AMA_gate') AS "AMA_gate",
         count(iv.kind) FILTER (WHERE iv.kind = 'dep_stand_AMA') AS "dep_stand_AMA",
         count(iv.kind) FILTER (WHERE iv.kind = 'dep_AMA_runway') AS "dep_AMA_runway"
  FROM g LEFT JOIN iv ON iv.s <= g.t AND g.t < iv.e
  GROUP BY g.t)
SELECT *, "arr_runway_AMA" + "AMA_gate" + "dep_stand_AMA" + "dep_AMA_runway" AS total FROM c
