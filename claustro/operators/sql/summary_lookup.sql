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
), p AS (
    SELECT pry_rei_id AS rei_id,
           count(*) FILTER (WHERE pry_tipo = 'externo') AS n_ext,
           count(*) FILTER (WHERE pry_tipo = 'interno') AS n_int,
           sum(CASE WHEN pry_tipo = 'externo' THEN pry_num_participantes_internos::BIGINT + pry_num_participantes_ext_nac + pry_num_participantes_ext_int ELSE 0 END) AS part_ext,
           sum(CASE WHEN pry_tipo = 'interno' THEN pry_num_participantes_internos::BIGINT + pry_num_participantes_ext_nac + pry_num_participantes_ext_int ELSE 0 END) AS part_int
    FROM research_projects GROUP BY pry_rei_id
), u AS (
    SELECT uni_rei_id AS rei_id,
           count(*) FILTER (WHERE uni_flag_es_centro) AS n_centros,
           count(*) FILTER (WHERE NOT uni_flag_es_centro) AS n_institutos
    FROM research_units GROUP BY uni_rei_id
)
SELECT s.request_id, s.side, s.rei_id,
       r.rei_presupuesto_externo + r.rei_presupuesto_interno AS rei_presupuesto_total_inv,
       coalesce(u.n_centros, 0)::BIGINT AS rei_total_centros,
       coalesce(u.n_institutos, 0)::BIGINT AS rei_total_institutos,
       coalesce(p.n_ext, 0)::BIGINT AS rei_num_proyectos_externos,
       coalesce(p.n_int, 0)::BIGINT AS rei_num_proyectos_internos,
       (CASE WHEN p.rei_id IS NULL THEN 0 ELSE p.part_ext END)::BIGINT AS rei_total_participantes_externos,
       (CASE WHEN p.rei_id IS NULL THEN 0 ELSE p.part_int END)::BIGINT AS rei_total_participantes_internos
FROM resolved s
JOIN annual_records r ON r.rei_id = s.rei_id
JOIN universities c ON c.cat_id = r.rei_cat_id
LEFT JOIN u ON u.rei_id = s.rei_id
LEFT JOIN p ON p.rei_id = s.rei_id
