WITH req AS (
    SELECT DISTINCT request_id, siglas_a, siglas_b, anio FROM dashboard_requests
), dflt AS (
    SELECT cat_siglas FROM universities WHERE cat_activa ORDER BY cat_id LIMIT 1
), sides AS (
    SELECT request_id, 'A' AS side, coalesce(siglas_a, (SELECT cat_siglas FROM dflt)) AS siglas,
           coalesce(anio, 2025) AS anio FROM req
    UNION ALL
    SELECT request_id, 'B', siglas_b, coalesce(anio, 2025) FROM req
    WHERE siglas_b IS NOT NULL AND siglas_b <> ''
      AND coalesce(siglas_a, (SELECT cat_siglas FROM dflt)) NOT IN ('', siglas_b)
), latest AS (
    SELECT c.cat_siglas, r.rei_anio, max(r.rei_id) AS rei_id
    FROM annual_records r JOIN universities c ON r.rei_cat_id = c.cat_id
    GROUP BY c.cat_siglas, r.rei_anio
), resolved AS (
    SELECT s.request_id, s.side, s.siglas, s.anio, l.rei_id
    FROM sides s LEFT JOIN latest l ON l.cat_siglas = s.siglas AND l.rei_anio = s.anio
), v AS (
    SELECT s.request_id, s.side,
           coalesce(r.rei_total_personal_phd, 0)::BIGINT AS v1,
           greatest(0, coalesce(r.rei_total_personal_academico, 0)::BIGINT - coalesce(r.rei_total_personal_phd, 0))::BIGINT AS v2,
           coalesce(r.rei_total_personal_contratado_inv, 0)::BIGINT AS v3,
           coalesce(r.rei_total_personal_apoyo, 0)::BIGINT AS v4
    FROM resolved s LEFT JOIN annual_records r ON r.rei_id = s.rei_id
), s2 AS (
    SELECT request_id, side, 1 AS slice, 'phd' AS label, v1 AS value, v1, v2, v3, v4 FROM v
    UNION ALL SELECT request_id, side, 2, 'academico_sin_phd', v2, v1, v2, v3, v4 FROM v
    UNION ALL SELECT request_id, side, 3, 'contratado_inv', v3, v1, v2, v3, v4 FROM v
    UNION ALL SELECT request_id, side, 4, 'apoyo', v4, v1, v2, v3, v4 FROM v
), t AS (SELECT *, greatest(v1, 0) + greatest(v2, 0) + greatest(v3, 0) + greatest(v4, 0) AS total FROM s2)
SELECT request_id, side, slice::INTEGER AS slice, label, value, total::BIGINT AS total,
       CASE WHEN total = 0 THEN 0 ELSE floor((value::DOUBLE / total::DOUBLE) * 100 + 0.5) END::BIGINT AS share
FROM t
