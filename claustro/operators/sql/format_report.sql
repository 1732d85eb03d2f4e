WITH req AS (
    SELECT DISTINCT request_id, siglas_a, siglas_b, anio FROM dashboard_requests
), dflt AS (
    SELECT cat_siglas FROM universities WHERE cat_activa ORDER BY cat_id LIMIT 1
), sides AS (
    SELECT request_id, 'A' AS side, coalesce(siglas_a, (SELECT cat_siglas FROM dflt)) AS siglas,
           coalesce(anio, 2025) AS anio FROM req
    UNION ALL
    SELECT request_id, 'B', siglas_b, coalesce(anio, 2025) FROM req
    WHERE siglas_b IS NOT NULL AND siglas_b <> ''
      AND coalesce(siglas_a, (SELECT cat_siglas FROM dflt)) NOT IN ('', siglas_b)
), latest AS (
    SELECT c.cat_siglas, r.rei_anio, max(r.rei_id) AS rei_id
    FROM annual_records r JOIN universities c ON r.rei_cat_id = c.cat_id
    GROUP BY c.cat_siglas, r.rei_anio
), resolved AS (
    SELECT s.request_id, s.side, s.siglas, l.rei_id
    FROM sides s JOIN latest l ON l.cat_siglas = s.siglas AND l.rei_anio = s.anio
), ranked AS (
    SELECT s.request_id, s.siglas, c.cat_nombre_oficial, p.pry_tipo, p.pry_titulo, p.pry_estado,
           coalesce(p.pry_monto_financiamiento, 0) AS amount,
           row_number() OVER (PARTITION BY s.request_id
                              ORDER BY coalesce(p.pry_monto_financiamiento, 0) DESC, s.side,
                                       CASE WHEN p.pry_tipo = 'externo' THEN 0 ELSE 1 END, p.pry_id) AS rank
    FROM resolved s
    JOIN research_projects p ON p.pry_rei_id = s.rei_id
    JOIN annual_records r ON r.rei_id = s.rei_id
    JOIN universities c ON c.cat_id = r.rei_cat_id
)
SELECT request_id, rank::INTEGER AS rank,
       siglas || ' — ' || cat_nombre_oficial AS label_display,
       upper(pry_tipo) AS tipo_display,
       coalesce(nullif(pry_titulo, ''), '(sin título)') AS titulo_display,
       coalesce(nullif(pry_estado, ''), '—') AS estado_display,
       CASE WHEN round(amount, 0) < 0 THEN '-' ELSE '' END || '$'
           || replace(format('{:,}', CAST(abs(round(amount, 0)) AS BIGINT)), ',', '.') AS monto_display
FROM ranked WHERE rank <= 5
