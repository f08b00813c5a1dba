SELECT 'run-0001' AS run_id, 'unimp_ramp_GBR' AS model, 'KQMH' AS airport, metric_key, metric_value
FROM ({performance_report} UNION ALL {second_truth_report}) m
