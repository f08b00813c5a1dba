-- The clean flight table: repaired rows, total taxi time and the seeded split.
SELECT *, date_diff('microsecond', arrival_runway_actual_time, arrival_stand_actual_time) / 1e6 AS actual_arrival_total_taxi_time,
       CASE WHEN ('0x' || substr(md5('1234:' || gufi), 1, 8))::UBIGINT / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS "group"
FROM {repaired_rows} x
