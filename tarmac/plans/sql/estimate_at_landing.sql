-- Latest airline message recorded strictly before landing, per KQMH arrival.
WITH landings AS (
  SELECT DISTINCT gufi, arrival_runway_actual_time FROM flight_summary
  WHERE arrival_aerodrome_icao_name = 'KQMH'
    AND arrival_runway_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'
), msgs AS (
  SELECT * FROM airline_messages
  WHERE "timestamp" BETWEEN TIMESTAMP '2026-02-28 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'
), ranked AS (
  SELECT l.gufi, l.arrival_runway_actual_time, m."timestamp", m.arrival_runway_airline_time,
         m.arrival_stand_airline_time,
         row_number() OVER (PARTITION BY l.gufi ORDER BY m.record_timestamp DESC, m."timestamp" DESC,
                            m.arrival_runway_airline_time DESC NULLS LAST,
                            m.arrival_stand_airline_time DESC NULLS LAST,
                            l.arrival_runway_actual_time DESC) AS rn
  FROM landings l JOIN msgs m ON l.gufi = m.gufi
  WHERE m.record_timestamp < l.arrival_runway_actual_time
)
SELECT gufi, arrival_runway_actual_time, "timestamp",
       arrival_runway_airline_time AS arrival_runway_airline_time_at_landing,
       arrival_stand_airline_time AS arrival_stand_airline_time_at_landing,
       date_diff('microsecond', arrival_runway_airline_time, arrival_stand_airline_time) / 1e6
         AS airline_taxi_in_prediction_seconds
FROM ranked WHERE rn = 1
