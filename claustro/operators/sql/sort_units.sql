SELECT row_number() OVER (ORDER BY lower(coalesce(uni_nombre, '')) COLLATE "binary", uni_id)::BIGINT AS position,
       uni_id, uni_nombre
FROM research_units
