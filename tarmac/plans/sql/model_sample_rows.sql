-- The 10 rows with the smallest seeded hash of '1234:sample:' || gufi (ties by gufi).
SELECT gufi, arrival_stand_actual, arrival_runway_actual, carrier, actual_arrival_ramp_taxi_time
FROM {unimpeded_ramp_dataset} d
WHERE "group" IN ('train', 'test')
ORDER BY ('0x' || substr(md5('1234:sample:' || gufi), 1, 8))::UBIGINT, gufi
LIMIT 10
