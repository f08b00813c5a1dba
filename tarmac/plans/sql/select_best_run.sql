-- The registered run with the lowest test metric of each model.
SELECT model, run_id, model_version, l.metric_key, metric_value
FROM run_log l JOIN (VALUES ('unimpeded_taxi_in_ramp', 'tilted_loss_test'), ('unimpeded_taxi_in_AMA', 'mean_absolute_error_test'),
                            ('impeded_taxi_in_AMA', 'mean_absolute_percentage_error_test'),
                            ('impeded_taxi_in_ramp', 'mean_absolute_error_test')) w(model, metric)
  ON l.registered_model = w.model || '_KQMH' AND l.metric_key = w.metric
WHERE metric_value IS NOT NULL AND NOT isnan(metric_value)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY metric_value, model_version DESC NULLS LAST, start_time DESC NULLS LAST,
                           run_id DESC NULLS LAST) = 1
