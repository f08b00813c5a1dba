-- First version of each flight: lowest seq, then earliest landing, take-off, gufi_ffs (nulls last).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY gufi ORDER BY seq NULLS LAST, arrival_runway_actual_time NULLS LAST,
                               departure_runway_actual_time NULLS LAST, gufi_ffs NULLS LAST) AS rn
  FROM {undelayed_join_rows} x) y
WHERE rn = 1
