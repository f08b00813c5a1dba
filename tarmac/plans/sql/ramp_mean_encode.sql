WITH d AS {impeded_ramp_dataset},
m AS (SELECT arrival_runway_actual, arrival_stand_actual, avg(actual_arrival_ramp_taxi_time) AS v FROM d
      WHERE "group" = 'train' GROUP BY arrival_runway_actual, arrival_stand_actual)
SELECT d.gufi, d.arrival_runway_actual, d.arrival_stand_actual, coalesce(m.v, 0.0) AS runway_stand_ramp_mean
FROM d LEFT JOIN m ON d.arrival_runway_actual = m.arrival_runway_actual AND d.arrival_stand_actual = m.arrival_stand_actual
