SELECT arrival_runway_actual, "group", count(*) AS flights, count(*) FILTER (WHERE "unimpeded_AMA") AS unimpeded,
       (count(*) FILTER (WHERE "unimpeded_AMA"))::DOUBLE / count(*) AS share,
       quantile_cont(actual_arrival_ama_taxi_time, 0.5) FILTER (WHERE "unimpeded_AMA") AS median_unimpeded_ama
FROM {unimpeded_ama_rows} u GROUP BY arrival_runway_actual, "group"
