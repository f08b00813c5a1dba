-- Time on the runway, up to the first sample below 30 knots, and in the movement area after it.
SELECT arrival_runway_actual, count(*) AS arrivals, count(exit_time) AS measured,
       quantile_cont(occupancy, 0.2) AS p20_occupancy, quantile_cont(occupancy, 0.5) AS median_occupancy,
       quantile_cont(occupancy, 0.8) AS p80_occupancy,
       quantile_cont(taxi, 0.2) AS p20_taxi, quantile_cont(taxi, 0.5) AS median_taxi, quantile_cont(taxi, 0.8) AS p80_taxi
FROM (SELECT *, epoch_us(exit_time - arrival_runway_actual_time) / 1e6 AS occupancy,
             epoch_us(arrival_movement_area_actual_time - exit_time) / 1e6 AS taxi
      FROM (SELECT c.gufi, c.arrival_runway_actual, c.arrival_runway_actual_time, c.arrival_movement_area_actual_time,
                   min(p."timestamp") AS exit_time
            FROM {clean_rows} c LEFT JOIN surface_positions p
              ON p.gufi = c.gufi AND p.system_id = 'ASDEX' AND p.position_speed < 30
             AND p."timestamp" > c.arrival_runway_actual_time AND p."timestamp" <= c.arrival_movement_area_actual_time
            WHERE c.isarrival AND c.arrival_runway_actual IS NOT NULL AND c.arrival_runway_actual_time IS NOT NULL
              AND c.arrival_movement_area_actual_time IS NOT NULL
            GROUP BY ALL)) GROUP BY arrival_runway_actual
