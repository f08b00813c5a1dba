-- Valid surface segments of the impeded base rows.
WITH b AS {impeded_base_rows}
SELECT gufi, 'arr_runway_AMA' AS kind, arrival_runway_actual_time AS s, arrival_movement_area_actual_time AS e FROM b
 WHERE isarrival AND arrival_movement_area_actual_time > arrival_runway_actual_time
UNION ALL
SELECT gufi, 'AMA_gate', arrival_movement_area_actual_time, arrival_stand_actual_time FROM b
 WHERE isarrival AND arrival_stand_actual_time > arrival_movement_area_actual_time
UNION ALL
SELECT gufi, 'dep_stand_AMA', departure_stand_actual_time, departure_movement_area_actual_time FROM b
 WHERE isdeparture AND departure_movement_area_actual_time > departure_stand_actual_time
UNION ALL
SELECT gufi, 'dep_AMA_runway', departure_movement_area_actual_time, departure_runway_actual_time FROM b
 WHERE isdeparture AND departure_runway_actual_time > departure_movement_area_actual_time
