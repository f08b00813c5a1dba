-- Seeded md5 split: test when the first 8 hex digits / 2^32 < 0.2.
SELECT gufi, CASE WHEN ('0x' || substr(md5('1234:' || gufi), 1, 8))::UBIGINT / 4294967296.0 < 0.2
                  THEN 'test' ELSE 'train' END AS "group"
FROM (SELECT DISTINCT gufi FROM {flight_summary_extract} x) y
