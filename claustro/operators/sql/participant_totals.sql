SELECT r.rei_id,
       sum(CASE WHEN p.pry_tipo = 'externo'
                THEN p.pry_num_participantes_internos::BIGINT + p.pry_num_participantes_ext_nac + p.pry_num_participantes_ext_int
                ELSE 0 END)::BIGINT AS participantes_externos,
       sum(CASE WHEN p.pry_tipo = 'interno'
                THEN p.pry_num_participantes_internos::BIGINT + p.pry_num_participantes_ext_nac + p.pry_num_participantes_ext_int
                ELSE 0 END)::BIGINT AS participantes_internos
FROM annual_records r LEFT JOIN research_projects p ON p.pry_rei_id = r.rei_id
GROUP BY r.rei_id
