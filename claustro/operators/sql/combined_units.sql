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
)
SELECT s.request_id,
       row_number() OVER (PARTITION BY s.request_id ORDER BY s.side, u.uni_id)::BIGINT AS position,
       s.side, s.siglas AS label, u.uni_id, u.uni_nombre, u.uni_campos_conocimiento, u.uni_area_cobertura,
       u.uni_num_personal_academico, u.uni_num_personal_apoyo, u.uni_presupuesto_anual
FROM resolved s JOIN research_units u ON u.uni_rei_id = s.rei_id
