WITH kpis AS (
SELECT r.rei_id,
       coalesce(r.rei_total_estudiantes, 0) AS estudiantes,
       coalesce(r.rei_total_personal_academico, 0) AS academico,
       coalesce(r.rei_total_personal_phd, 0) AS phd,
       coalesce(r.rei_total_personal_contratado_inv, 0) AS contratado_inv,
       coalesce(r.rei_total_personal_apoyo, 0) AS apoyo,
       coalesce(r.rei_presupuesto_externo, 0) AS presupuesto_externo,
       coalesce(r.rei_presupuesto_interno, 0) AS presupuesto_interno,
       coalesce(r.rei_presupuesto_externo, 0) + coalesce(r.rei_presupuesto_interno, 0) AS presupuesto_total,
       (SELECT count(*) FROM research_units u WHERE u.uni_rei_id = r.rei_id)::BIGINT AS n_unidades,
       (SELECT count(*) FROM research_projects p WHERE p.pry_rei_id = r.rei_id AND p.pry_tipo = 'externo')::BIGINT AS n_externos,
       (SELECT count(*) FROM research_projects p WHERE p.pry_rei_id = r.rei_id AND p.pry_tipo IS DISTINCT FROM 'externo')::BIGINT AS n_internos
FROM annual_records r
), picked AS (
    SELECT max(r.rei_id) AS rei_id
    FROM annual_records r JOIN universities c ON r.rei_cat_id = c.cat_id
    GROUP BY c.cat_siglas, r.rei_anio
), figures AS (
    SELECT r.rei_anio, c.cat_ciudad, k.*,
           (SELECT count(*) FROM research_units u WHERE u.uni_rei_id = r.rei_id AND u.uni_flag_es_centro) AS n_centros,
           (SELECT count(*) FROM research_units u WHERE u.uni_rei_id = r.rei_id AND NOT u.uni_flag_es_centro) AS n_institutos
    FROM picked JOIN annual_records r USING (rei_id) JOIN universities c ON r.rei_cat_id = c.cat_id JOIN kpis k USING (rei_id)
)
SELECT rei_anio, cat_ciudad, count(*) AS n_universidades, sum(estudiantes) AS estudiantes, sum(academico) AS academico,
       sum(phd) AS phd,
       CASE WHEN sum(academico) = 0 THEN 0 ELSE floor(sum(phd)::DOUBLE / sum(academico)::DOUBLE * 100 + 0.5) END::BIGINT AS phd_share,
       sum(presupuesto_total) AS presupuesto_total, sum(n_centros) AS n_centros, sum(n_institutos) AS n_institutos,
       sum(n_externos + n_internos) AS n_proyectos
FROM figures
GROUP BY GROUPING SETS ((rei_anio, cat_ciudad), (rei_anio))
