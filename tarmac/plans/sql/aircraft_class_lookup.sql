-- Trimmed aircraft type to class, one row per type.
SELECT aircraft_type, max(category) AS category FROM (
  SELECT regexp_replace(aircraft_type, '^\s+|\s+$', '', 'g') AS aircraft_type,
         regexp_replace(category, '^\s+|\s+$', '', 'g') AS category
  FROM aircraft_classes) t
WHERE aircraft_type IS NOT NULL AND aircraft_type <> ''
GROUP BY aircraft_type
