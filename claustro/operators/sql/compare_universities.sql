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
), kpi AS (
    SELECT r.rei_id,
           coalesce(r.rei_total_estudiantes, 0)::BIGINT AS estudiantes,
           coalesce(r.rei_total_personal_academico, 0)::BIGINT AS academico,
           coalesce(r.rei_total_personal_phd, 0)::BIGINT AS phd,
           (coalesce(r.rei_presupuesto_externo, 0) + coalesce(r.rei_presupuesto_interno, 0))::DECIMAL(16,2) AS presupuesto_total,
           (SELECT count(*) FROM research_units u WHERE u.uni_rei_id = r.rei_id)::BIGINT AS n_unidades,
           (SELECT count(*) FROM research_projects p WHERE p.pry_rei_id = r.rei_id AND p.pry_tipo = 'externo')::BIGINT AS n_externos,
           (SELECT count(*) FROM research_projects p WHERE p.pry_rei_id = r.rei_id AND p.pry_tipo IS DISTINCT FROM 'externo')::BIGINT AS n_internos
    FROM annual_records r
), a AS (SELECT s.*, k.* EXCLUDE (rei_id) FROM resolved s LEFT JOIN kpi k ON k.rei_id = s.rei_id WHERE side = 'A'),
   b AS (SELECT s.*, k.* EXCLUDE (rei_id) FROM resolved s LEFT JOIN kpi k ON k.rei_id = s.rei_id WHERE side = 'B')
SELECT a.request_id, a.anio::INTEGER AS anio, a.siglas AS siglas_a, b.siglas AS siglas_b,
       (a.rei_id IS NULL AND b.rei_id IS NULL) AS no_data,
       coalesce(a.estudiantes, 0) AS estudiantes_a, coalesce(b.estudiantes, 0) AS estudiantes_b,
       coalesce(a.academico, 0) AS academico_a, coalesce(b.academico, 0) AS academico_b,
       coalesce(a.phd, 0) AS phd_a, coalesce(b.phd, 0) AS phd_b,
       coalesce(a.presupuesto_total, 0)::DECIMAL(16,2) AS presupuesto_total_a,
       coalesce(b.presupuesto_total, 0)::DECIMAL(16,2) AS presupuesto_total_b,
       coalesce(a.n_unidades, 0) AS n_unidades_a, coalesce(b.n_unidades, 0) AS n_unidades_b,
       coalesce(a.n_externos, 0) AS n_externos_a, coalesce(b.n_externos, 0) AS n_externos_b,
       coalesce(a.n_internos, 0) AS n_internos_a, coalesce(b.n_internos, 0) AS n_internos_b
FROM a LEFT JOIN b ON a.request_id = b.request_id
