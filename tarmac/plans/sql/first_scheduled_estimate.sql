-- Earliest complete airline estimate in range, per KQMH arrival.
WITH arrivals AS (
  SELECT DISTINCT gufi FROM flight_summary
  WHERE arrival_aerodrome_icao_name = 'KQMH'
    AND arrival_runway_actual_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'
), ranked AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.gufi ORDER BY m."timestamp", m.record_timestamp NULLS LAST,
                                  m.arrival_runway_airline_time, m.arrival_stand_airline_time,
                                  m.message_type) AS rn
  FROM airline_messages m
  WHERE m."timestamp" BETWEEN TIMESTAMP '2026-02-28 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'
    AND m.arrival_runway_airline_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-29 00:00:00'
    AND m.arrival_stand_airline_time IS NOT NULL
    AND m.gufi IN (SELECT gufi FROM arrivals)
)
SELECT gufi, message_type, "timestamp" AS source_timestamp,
       arrival_runway_airline_time AS airline_on_time, arrival_stand_airline_time AS airline_in_time,
       date_diff('microsecond', arrival_runway_airline_time, arrival_stand_airline_time) / 1e6
         AS scheduled_taxi_in_prediction_seconds
FROM ranked WHERE rn = 1
