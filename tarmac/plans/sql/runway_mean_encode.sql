WITH d AS {impeded_dataset},
m AS (SELECT arrival_runway_actual, avg(actual_arrival_ama_taxi_time) AS v FROM d WHERE "group" = 'train'
      GROUP BY arrival_runway_actual)
SELECT d.gufi, d.arrival_runway_actual, coalesce(m.v, 0.0) AS runway_ama_mean
FROM d LEFT JOIN m ON d.arrival_runway_actual = m.arrival_runway_actual
