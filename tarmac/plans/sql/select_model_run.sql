-- Most recent registered version per model of KQMH (ties: latest start, greatest run id).
WITH m AS (SELECT * FROM (VALUES ('unimpeded_taxi_in_ramp'), ('unimpeded_taxi_in_AMA'), ('impeded_taxi_in_AMA'),
                                  ('impeded_taxi_in_ramp')) t(model)),
r AS (SELECT DISTINCT run_id, registered_model, model_version, start_time FROM run_log)
SELECT model, registered_model, run_id, model_version, 'most_recent_registered' AS policy FROM (
  SELECT m.model, r.*, row_number() OVER (PARTITION BY m.model ORDER BY r.model_version DESC NULLS LAST,
                                          r.start_time DESC NULLS LAST, r.run_id DESC) AS rn
  FROM m JOIN r ON r.registered_model = m.model || '_KQMH') x
WHERE rn = 1
