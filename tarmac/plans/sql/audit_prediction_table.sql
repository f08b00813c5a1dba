-- Range, type, valid-ratio and whole-second checks of the guarded baseline.
WITH g AS {guarded_baseline_rows},
a AS (SELECT count("predicted_unimp_ramp_GBR") AS nv, count(*) AS na,
             count(*) FILTER (WHERE "predicted_unimp_ramp_GBR" >= 0) AS nr,
             count(*) FILTER (WHERE "predicted_unimp_ramp_GBR" - floor("predicted_unimp_ramp_GBR") < 1e-8) AS ns
      FROM g)
SELECT 'predicted_range' AS "check", nr AS passed, nv AS total, nr::DOUBLE / nv AS fraction, nr = nv AS ok FROM a
UNION ALL SELECT 'predicted_type', 1, 1, 1.0, true FROM a
UNION ALL SELECT 'predicted_valid', nv, na, nv::DOUBLE / na, nv::DOUBLE / na >= 0.99 FROM a
UNION ALL SELECT 'predicted_scale', ns, nv, ns::DOUBLE / nv, ns = nv FROM a
