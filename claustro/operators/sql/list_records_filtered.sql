WITH filters(run, siglas, anio) AS (
    VALUES (1, 'UPUQTDX', 2024), (2, '', 2024), (3, 'UPUQTDX', NULL), (4, NULL, 0), (5, 'upuqtdx', NULL)
)
SELECT f.run, row_number() OVER (PARTITION BY f.run ORDER BY r.rei_id DESC)::BIGINT AS position,
       r.rei_id, c.cat_siglas AS universidad_siglas, c.cat_nombre_oficial AS universidad_nombre,
       r.rei_anio AS anio, r.rei_fecha_corte AS fecha_corte
FROM annual_records r JOIN universities c ON r.rei_cat_id = c.cat_id
JOIN filters f ON (coalesce(f.siglas, '') = '' OR f.siglas = c.cat_siglas) AND (f.anio IS NULL OR f.anio = r.rei_anio)
