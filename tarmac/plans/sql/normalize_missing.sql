SELECT gufi, nullif(arrival_runway_actual, '') AS arrival_runway_actual, nullif(arrival_stand_actual, '') AS arrival_stand_actual,
       CASE WHEN carrier IS NULL OR carrier = '' THEN 'missing_value' ELSE carrier END AS carrier,
       CASE WHEN aircraft_type IS NULL OR aircraft_type = '' THEN 'missing_value' ELSE aircraft_type END AS aircraft_type,
       CASE WHEN isnan(airline_taxi_in_prediction_seconds) THEN NULL ELSE airline_taxi_in_prediction_seconds END
         AS airline_taxi_in_prediction_seconds
FROM {impeded_dataset} d
