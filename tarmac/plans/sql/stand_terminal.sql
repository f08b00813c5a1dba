SELECT arrival_stand_actual,
       CASE WHEN regexp_extract(arrival_stand_actual, '^[A-Za-z]+', 0) <> ''
            THEN regexp_extract(arrival_stand_actual, '^[A-Za-z]+', 0)
            WHEN regexp_extract(arrival_stand_actual, '[0-9]', 0) <> ''
            THEN regexp_extract(arrival_stand_actual, '[0-9]', 0) END AS terminal
FROM (SELECT DISTINCT arrival_stand_actual FROM {clean_rows} c WHERE isarrival AND arrival_stand_actual IS NOT NULL) s
