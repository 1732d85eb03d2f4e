WITH u AS (
    SELECT uni_rei_id AS rei_id,
           count(*) FILTER (WHERE uni_flag_es_centro) AS n_centros,
           count(*) FILTER (WHERE NOT uni_flag_es_centro) AS n_institutos
    FROM research_units GROUP BY uni_rei_id
), p AS (
    SELECT pry_rei_id AS rei_id,
           count(*) FILTER (WHERE pry_tipo = 'externo') AS n_ext,
           count(*) FILTER (WHERE pry_tipo = 'interno') AS n_int,
           sum(CASE WHEN pry_tipo = 'externo' THEN pry_num_participantes_internos::BIGINT + pry_num_participantes_ext_nac + pry_num_participantes_ext_int ELSE 0 END) AS part_ext,
           sum(CASE WHEN pry_tipo = 'interno' THEN pry_num_participantes_internos::BIGINT + pry_num_participantes_ext_nac + pry_num_participantes_ext_int ELSE 0 END) AS part_int
    FROM research_projects GROUP BY pry_rei_id
)
SELECT r.rei_id, c.cat_nombre_oficial, c.cat_siglas, c.cat_ciudad, r.rei_anio,
       r.rei_total_estudiantes, r.rei_total_personal_academico, r.rei_total_personal_phd,
       r.rei_pct_presupuesto_inv,
       r.rei_presupuesto_externo + r.rei_presupuesto_interno AS rei_presupuesto_total_inv,
       coalesce(u.n_centros, 0)::BIGINT AS rei_total_centros,
       coalesce(u.n_institutos, 0)::BIGINT AS rei_total_institutos,
       coalesce(p.n_ext, 0)::BIGINT AS rei_num_proyectos_externos,
       coalesce(p.n_int, 0)::BIGINT AS rei_num_proyectos_internos,
       (CASE WHEN p.rei_id IS NULL THEN 0 ELSE p.part_ext END)::BIGINT AS rei_total_participantes_externos,
       (CASE WHEN p.rei_id IS NULL THEN 0 ELSE p.part_int END)::BIGINT AS rei_total_participantes_internos
FROM annual_records r
JOIN universities c ON r.rei_cat_id = c.cat_id
LEFT JOIN u ON u.rei_id = r.rei_id
LEFT JOIN p ON p.rei_id = r.rei_id
