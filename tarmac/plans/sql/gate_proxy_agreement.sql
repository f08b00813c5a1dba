SELECT g.gate_occupied_at_landing_proxy, s.gate_conflict_at_landing, count(*) AS "rows"
FROM {gate_occupied} g JOIN surface_summary s ON g.gufi = s.gufi
WHERE s.airport = 'KQMH' AND s.isarrival
GROUP BY 1, 2
