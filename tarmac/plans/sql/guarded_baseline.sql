SELECT gufi, "group", predicted_baseline, "predicted_unimp_ramp_GBR", missing_core_features, guarded
FROM {guarded_baseline_rows} x
