SELECT row_number() OVER (ORDER BY cat_siglas COLLATE "binary", cat_id)::BIGINT AS position,
       cat_id, cat_siglas, cat_nombre_oficial, cat_ciudad, cat_activa
FROM universities
