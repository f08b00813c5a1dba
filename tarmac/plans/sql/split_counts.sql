SELECT "group", count(*) AS "rows" FROM {unimpeded_ramp_dataset} x GROUP BY "group"
