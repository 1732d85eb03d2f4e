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
), k AS (
    SELECT s.request_id, s.side,
           coalesce(r.rei_total_personal_phd, 0)::DOUBLE AS phd,
           coalesce(r.rei_total_personal_academico, 0)::DOUBLE AS acad,
           coalesce(r.rei_presupuesto_interno, 0)::DOUBLE AS i,
           coalesce(r.rei_presupuesto_externo, 0)::DOUBLE AS e,
           (SELECT count(*) FROM research_projects p WHERE p.pry_rei_id = s.rei_id AND p.pry_tipo = 'externo')::DOUBLE AS ne,
           (SELECT count(*) FROM research_projects p WHERE p.pry_rei_id = s.rei_id AND p.pry_tipo IS DISTINCT FROM 'externo')::DOUBLE AS ni
    FROM resolved s LEFT JOIN annual_records r ON r.rei_id = s.rei_id
)
SELECT request_id, side,
       CASE WHEN acad = 0 THEN 0 ELSE floor((phd / acad) * 100 + 0.5) END::BIGINT AS phd_share,
       least(100.0, greatest(0.0, (i / greatest(1.0, i, e)) * 100)) AS pct_interno,
       least(100.0, greatest(0.0, (e / greatest(1.0, i, e)) * 100)) AS pct_externo,
       least(100.0, greatest(0.0, (ne / greatest(1.0, ne + ni)) * 100)) AS pct_externos,
       least(100.0, greatest(0.0, (ni / greatest(1.0, ne + ni)) * 100)) AS pct_internos
FROM k
