WITH latest AS (
    SELECT cat_siglas, rei_anio AS anio, max(rei_id) AS rei_id
    FROM annual_records JOIN universities ON rei_cat_id = cat_id GROUP BY ALL
), named AS (
    SELECT cat_siglas, anio, u.*, lower(regexp_replace(uni_nombre, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS nombre
    FROM latest JOIN research_units u ON uni_rei_id = rei_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cat_siglas, nombre ORDER BY anio DESC, uni_id DESC) AS place
    FROM named WHERE nombre <> ''
)
SELECT r.cat_siglas, r.nombre, min(r.anio) AS primer_anio, max(r.anio) AS ultimo_anio, count(DISTINCT r.anio) AS n_anios,
       max(r.anio) = (SELECT max(anio) FROM latest l WHERE l.cat_siglas = r.cat_siglas) AS vigente,
       bool_or(CASE WHEN place = 1 THEN uni_flag_es_centro END) AS es_centro,
       max(CASE WHEN place = 1 THEN uni_presupuesto_anual END) AS presupuesto
FROM ranked r GROUP BY r.cat_siglas, r.nombre
