SELECT gufi, CASE WHEN arrival_runway_actual_time >= TIMESTAMP '2026-03-22 00:00:00' THEN 'test' ELSE 'train' END AS "group"
FROM {repaired_rows} x
