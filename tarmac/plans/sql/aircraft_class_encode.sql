SELECT c.gufi, c.aircraft_type, coalesce(l.category, 'OTHER') AS aircraft_class
FROM {clean_rows} c LEFT JOIN {aircraft_class_lookup} l ON c.aircraft_type = l.aircraft_type
WHERE c.isarrival
