SELECT row_number() OVER (ORDER BY r.rei_id DESC)::BIGINT AS position,
       r.rei_id, c.cat_siglas AS universidad_siglas, c.cat_nombre_oficial AS universidad_nombre,
       r.rei_anio AS anio, r.rei_fecha_corte AS fecha_corte
FROM annual_records r JOIN universities c ON r.rei_cat_id = c.cat_id
