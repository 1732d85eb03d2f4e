WITH kpis AS (
SELECT r.rei_id,
       coalesce(r.rei_total_estudiantes, 0) AS estudiantes,
       coalesce(r.rei_total_personal_academico, 0) AS academico,
       coalesce(r.rei_total_personal_phd, 0) AS phd,
       coalesce(r.rei_total_personal_contratado_inv, 0) AS contratado_inv,
       coalesce(r.rei_total_personal_apoyo, 0) AS apoyo,
       coalesce(r.rei_presupuesto_externo, 0) AS presupuesto_externo,
       coalesce(r.rei_presupuesto_interno, 0) AS presupuesto_interno,
       coalesce(r.rei_presupuesto_externo, 0) + coalesce(r.rei_presupuesto_interno, 0) AS presupuesto_total,
       (SELECT count(*) FROM research_units u WHERE u.uni_rei_id = r.rei_id)::BIGINT AS n_unidades,
       (SELECT count(*) FROM research_projects p WHERE p.pry_rei_id = r.rei_id AND p.pry_tipo = 'externo')::BIGINT AS n_externos,
       (SELECT count(*) FROM research_projects p WHERE p.pry_rei_id = r.rei_id AND p.pry_tipo IS DISTINCT FROM 'externo')::BIGINT AS n_internos
FROM annual_records r
), figures AS (
    SELECT c.cat_siglas, r.rei_anio AS anio, max(r.rei_id) AS rei_id
    FROM annual_records r JOIN universities c ON r.rei_cat_id = c.cat_id
    GROUP BY c.cat_siglas, r.rei_anio
), now AS (
    SELECT f.cat_siglas, f.anio, k.*, k.n_externos + k.n_internos AS proyectos FROM figures f JOIN kpis k USING (rei_id)
)
SELECT n.cat_siglas, n.anio, n.rei_id, p.anio AS anio_previo,
       n.estudiantes - p.estudiantes AS cambio_estudiantes, n.academico - p.academico AS cambio_academico,
       n.phd - p.phd AS cambio_phd, n.presupuesto_total - p.presupuesto_total AS cambio_presupuesto,
       n.proyectos - p.proyectos AS cambio_proyectos,
       CASE WHEN p.presupuesto_total > 0
            THEN (n.presupuesto_total - p.presupuesto_total)::DOUBLE / p.presupuesto_total::DOUBLE * 100 END AS pct_presupuesto
FROM now n LEFT JOIN now p
  ON p.cat_siglas = n.cat_siglas
 AND p.anio = (SELECT max(e.anio) FROM now e WHERE e.cat_siglas = n.cat_siglas AND e.anio < n.anio)
