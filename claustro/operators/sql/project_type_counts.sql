SELECT r.rei_id,
       count(p.pry_id) FILTER (WHERE p.pry_tipo = 'externo')::BIGINT AS n_externos,
       count(p.pry_id) FILTER (WHERE p.pry_tipo = 'interno')::BIGINT AS n_internos
FROM annual_records r LEFT JOIN research_projects p ON p.pry_rei_id = r.rei_id
GROUP BY r.rei_id
