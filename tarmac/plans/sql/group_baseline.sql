SELECT gufi, "group", arrival_runway_actual, predicted_baseline FROM {group_baseline_rows} b
