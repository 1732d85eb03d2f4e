WITH c AS (
    SELECT r.rei_id,
           count(p.pry_id) FILTER (WHERE p.pry_tipo = 'externo')::BIGINT AS n_externos,
           count(p.pry_id) FILTER (WHERE p.pry_tipo IS DISTINCT FROM 'externo')::BIGINT AS n_internos
    FROM annual_records r LEFT JOIN research_projects p ON p.pry_rei_id = r.rei_id
    GROUP BY r.rei_id
)
SELECT rei_id, n_externos, n_internos,
       least(100.0, greatest(0.0, (n_externos::DOUBLE / greatest(1.0, (n_externos + n_internos)::DOUBLE)) * 100)) AS pct_externos,
       least(100.0, greatest(0.0, (n_internos::DOUBLE / greatest(1.0, (n_externos + n_internos)::DOUBLE)) * 100)) AS pct_internos
FROM c
