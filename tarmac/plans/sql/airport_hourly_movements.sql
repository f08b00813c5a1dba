WITH r AS {repaired_rows},
m AS (
  SELECT date_trunc('hour', arrival_runway_actual_time) AS hour, 1 AS a, 0 AS d FROM r
   WHERE isarrival AND arrival_runway_actual_time IS NOT NULL
  UNION ALL
  SELECT date_trunc('hour', departure_runway_actual_time), 0, 1 FROM r
   WHERE isdeparture AND departure_runway_actual_time IS NOT NULL)
SELECT hour, sum(a)::BIGINT AS arrivals, sum(d)::BIGINT AS departures, (sum(a) + sum(d))::BIGINT AS movements
FROM m GROUP BY hour
