SELECT row_number() OVER (ORDER BY coalesce(uni_num_personal_apoyo, 0) DESC, uni_id)::BIGINT AS position,
       uni_id, uni_num_personal_apoyo
FROM research_units
