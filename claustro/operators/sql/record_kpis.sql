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
