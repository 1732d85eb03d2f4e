WITH latest AS (
    SELECT cat_siglas, max(rei_id) AS rei_id FROM annual_records JOIN universities ON rei_cat_id = cat_id GROUP BY cat_siglas, rei_anio
), measures AS (
    SELECT rei_id, rei_total_estudiantes::DECIMAL(15,2) AS rei_total_estudiantes,
           rei_total_personal_academico::DECIMAL(15,2) AS rei_total_personal_academico,
           rei_total_personal_phd::DECIMAL(15,2) AS rei_total_personal_phd,
           rei_total_personal_contratado_inv::DECIMAL(15,2) AS rei_total_personal_contratado_inv,
           rei_total_personal_apoyo::DECIMAL(15,2) AS rei_total_personal_apoyo,
           rei_pct_presupuesto_inv::DECIMAL(15,2) AS rei_pct_presupuesto_inv,
           rei_presupuesto_externo, rei_presupuesto_interno,
           rei_num_est_pregrado_proy::DECIMAL(15,2) AS rei_num_est_pregrado_proy,
           rei_num_alumni_pregrado_proy::DECIMAL(15,2) AS rei_num_alumni_pregrado_proy,
           rei_num_est_posgrado_proy::DECIMAL(15,2) AS rei_num_est_posgrado_proy,
           rei_num_alumni_posgrado_proy::DECIMAL(15,2) AS rei_num_alumni_posgrado_proy
    FROM annual_records
), figures AS (
    SELECT cat_siglas, rei_id, column_name, valor
    FROM (UNPIVOT measures ON COLUMNS(* EXCLUDE rei_id) INTO NAME column_name VALUE valor) JOIN latest USING (rei_id)
    WHERE valor > 0
), others AS (
    SELECT a.rei_id, a.column_name, a.valor, b.valor AS other,
           row_number() OVER (PARTITION BY a.rei_id, a.column_name ORDER BY b.valor) AS place,
           count(*) OVER (PARTITION BY a.rei_id, a.column_name) AS n
    FROM figures a JOIN figures b ON a.cat_siglas = b.cat_siglas AND a.column_name = b.column_name AND a.rei_id <> b.rei_id
), medians AS (
    SELECT rei_id, column_name, valor,
           ((min(other) FILTER (place = (n + 1) // 2) + min(other) FILTER (place = n // 2 + 1)) * 0.5)::DECIMAL(16,3) AS mediana
    FROM others GROUP BY rei_id, column_name, valor
)
SELECT *, valor::DOUBLE / mediana::DOUBLE AS ratio FROM medians WHERE valor >= 10 * mediana OR mediana >= 10 * valor
