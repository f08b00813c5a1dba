-- Runway-override rows with the surface system's undelayed times; the six
-- match keys compare null-safely.
WITH l AS {runway_override_rows}, r AS {undelayed_times_extract}
SELECT l.*, r.gufi AS gufi_ffs, r.undelayed_arrival_ramp_transit_time, r.undelayed_arrival_ama_transit_time,
       r.undelayed_arrival_total_transit_time
FROM l LEFT JOIN r
  ON l.acid IS NOT DISTINCT FROM r.acid AND l.isarrival IS NOT DISTINCT FROM r.isarrival
 AND l.isdeparture IS NOT DISTINCT FROM r.isdeparture
 AND l.departure_stand_initial_time IS NOT DISTINCT FROM r.departure_stand_initial_time
 AND l.departure_aerodrome_icao_name IS NOT DISTINCT FROM r.departure_aerodrome_icao_name
 AND l.arrival_aerodrome_icao_name IS NOT DISTINCT FROM r.arrival_aerodrome_icao_name
