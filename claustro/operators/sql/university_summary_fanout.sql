-- Each project's participants count once for every unit of its record, and once where the record has no unit.
WITH units AS (
    SELECT uni_rei_id, count(*) AS units, count_if(uni_flag_es_centro) AS centres, count_if(NOT uni_flag_es_centro) AS institutes
    FROM research_units GROUP BY ALL
), weighted AS (
    SELECT pry_rei_id, pry_tipo,
           (pry_num_participantes_internos::BIGINT + pry_num_participantes_ext_nac + pry_num_participantes_ext_int)
           * greatest(1, coalesce(units, 0)) AS participants
    FROM research_projects LEFT JOIN units ON uni_rei_id = pry_rei_id
), projects AS (
    SELECT pry_rei_id, count_if(pry_tipo = 'externo') AS external, count_if(pry_tipo = 'interno') AS internal,
           sum(if(pry_tipo = 'externo', participants, 0)) AS external_people,
           sum(if(pry_tipo = 'interno', participants, 0)) AS internal_people
    FROM weighted GROUP BY ALL
)
SELECT rei_id, cat_nombre_oficial, cat_siglas, cat_ciudad, rei_anio,
       rei_total_estudiantes, rei_total_personal_academico, rei_total_personal_phd, rei_pct_presupuesto_inv,
       rei_presupuesto_externo + rei_presupuesto_interno AS rei_presupuesto_total_inv,
       coalesce(centres, 0)::BIGINT AS rei_total_centros,
       coalesce(institutes, 0)::BIGINT AS rei_total_institutos,
       coalesce(external, 0)::BIGINT AS rei_num_proyectos_externos,
       coalesce(internal, 0)::BIGINT AS rei_num_proyectos_internos,
       if(pry_rei_id IS NULL, 0, external_people)::BIGINT AS rei_total_participantes_externos,
       if(pry_rei_id IS NULL, 0, internal_people)::BIGINT AS rei_total_participantes_internos
FROM annual_records
JOIN universities ON cat_id = rei_cat_id
LEFT JOIN units ON uni_rei_id = rei_id
LEFT JOIN projects ON pry_rei_id = rei_id
