WITH t AS (SELECT * FROM {unimpeded_ramp_dataset} d WHERE "group" = 'train'),
c AS (
  SELECT DISTINCT 'arrival_runway_actual' AS feature, arrival_runway_actual AS category FROM t
  UNION SELECT DISTINCT 'carrier', CASE WHEN carrier IS NULL OR carrier = '' THEN 'missing_value' ELSE carrier END FROM t
  UNION SELECT DISTINCT 'terminal',
         CASE WHEN regexp_extract(arrival_stand_actual, '^[A-Za-z]+', 0) <> ''
              THEN regexp_extract(arrival_stand_actual, '^[A-Za-z]+', 0)
              WHEN regexp_extract(arrival_stand_actual, '[0-9]', 0) <> ''
              THEN regexp_extract(arrival_stand_actual, '[0-9]', 0) END FROM t)
SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY encode(category)) - 1)::INTEGER AS category_index
FROM c WHERE category IS NOT NULL
