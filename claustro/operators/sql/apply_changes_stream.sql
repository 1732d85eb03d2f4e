WITH ch AS (
    SELECT DISTINCT change_id, rei_id, changed_at, column_name, new_value FROM record_changes
), typed AS (
    SELECT ch.*, trim(new_value) AS t FROM ch
    WHERE rei_id IN (SELECT rei_id FROM annual_records)
), v AS (
    SELECT *,
        CASE
            WHEN new_value IS NULL THEN true
            WHEN column_name = 'rei_fecha_corte' THEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(t, '%Y-%m-%d') IS NOT NULL
            WHEN column_name IN ('rei_pct_presupuesto_inv') THEN TRY_CAST(t AS DECIMAL(5,2)) BETWEEN 0 AND 100
            WHEN column_name IN ('rei_presupuesto_externo', 'rei_presupuesto_interno') THEN TRY_CAST(t AS DECIMAL(15,2)) >= 0
            WHEN column_name IN ('rei_total_estudiantes', 'rei_total_personal_academico', 'rei_total_personal_phd',
                                 'rei_total_personal_contratado_inv', 'rei_total_personal_apoyo', 'rei_num_est_pregrado_proy',
                                 'rei_num_alumni_pregrado_proy', 'rei_num_est_posgrado_proy', 'rei_num_alumni_posgrado_proy')
                THEN regexp_matches(t, '^[+-]?[0-9]+$') AND TRY_CAST(t AS INTEGER) >= 0
            ELSE false
        END AS ok
    FROM typed
), w AS (
    SELECT *, row_number() OVER (PARTITION BY rei_id, column_name ORDER BY changed_at DESC, change_id DESC) AS rk
    FROM v WHERE coalesce(ok, false)
), win AS (SELECT * FROM w WHERE rk = 1),
last AS (SELECT rei_id, max(changed_at) AS last_change FROM v WHERE coalesce(ok, false) GROUP BY rei_id)
SELECT r.rei_id, r.rei_cat_id, r.rei_anio,
    CASE WHEN f.rei_id IS NOT NULL THEN CAST(f.t AS DATE) ELSE r.rei_fecha_corte END AS rei_fecha_corte,
    CASE WHEN c1.rei_id IS NOT NULL THEN CAST(c1.t AS INTEGER) ELSE r.rei_total_estudiantes END AS rei_total_estudiantes,
    CASE WHEN c2.rei_id IS NOT NULL THEN CAST(c2.t AS INTEGER) ELSE r.rei_total_personal_academico END AS rei_total_personal_academico,
    CASE WHEN c3.rei_id IS NOT NULL THEN CAST(c3.t AS INTEGER) ELSE r.rei_total_personal_phd END AS rei_total_personal_phd,
    CASE WHEN c4.rei_id IS NOT NULL THEN CAST(c4.t AS INTEGER) ELSE r.rei_total_personal_contratado_inv END AS rei_total_personal_contratado_inv,
    CASE WHEN c5.rei_id IS NOT NULL THEN CAST(c5.t AS INTEGER) ELSE r.rei_total_personal_apoyo END AS rei_total_personal_apoyo,
    CASE WHEN c6.rei_id IS NOT NULL THEN CAST(c6.t AS DECIMAL(5,2)) ELSE r.rei_pct_presupuesto_inv END AS rei_pct_presupuesto_inv,
    CASE WHEN c7.rei_id IS NOT NULL THEN CAST(c7.t AS DECIMAL(15,2)) ELSE r.rei_presupuesto_externo END AS rei_presupuesto_externo,
    CASE WHEN c8.rei_id IS NOT NULL THEN CAST(c8.t AS DECIMAL(15,2)) ELSE r.rei_presupuesto_interno END AS rei_presupuesto_interno,
    CASE WHEN c9.rei_id IS NOT NULL THEN CAST(c9.t AS INTEGER) ELSE r.rei_num_est_pregrado_proy END AS rei_num_est_pregrado_proy,
    CASE WHEN c10.rei_id IS NOT NULL THEN CAST(c10.t AS INTEGER) ELSE r.rei_num_alumni_pregrado_proy END AS rei_num_alumni_pregrado_proy,
    CASE WHEN c11.rei_id IS NOT NULL THEN CAST(c11.t AS INTEGER) ELSE r.rei_num_est_posgrado_proy END AS rei_num_est_posgrado_proy,
    CASE WHEN c12.rei_id IS NOT NULL THEN CAST(c12.t AS INTEGER) ELSE r.rei_num_alumni_posgrado_proy END AS rei_num_alumni_posgrado_proy,
    r.rei_created_at,
    coalesce(last.last_change, r.rei_updated_at) AS rei_updated_at
FROM annual_records r
LEFT JOIN win f ON f.rei_id = r.rei_id AND f.column_name = 'rei_fecha_corte'
LEFT JOIN win c1 ON c1.rei_id = r.rei_id AND c1.column_name = 'rei_total_estudiantes'
LEFT JOIN win c2 ON c2.rei_id = r.rei_id AND c2.column_name = 'rei_total_personal_academico'
LEFT JOIN win c3 ON c3.rei_id = r.rei_id AND c3.column_name = 'rei_total_personal_phd'
LEFT JOIN win c4 ON c4.rei_id = r.rei_id AND c4.column_name = 'rei_total_personal_contratado_inv'
LEFT JOIN win c5 ON c5.rei_id = r.rei_id AND c5.column_name = 'rei_total_personal_apoyo'
LEFT JOIN win c6 ON c6.rei_id = r.rei_id AND c6.column_name = 'rei_pct_presupuesto_inv'
LEFT JOIN win c7 ON c7.rei_id = r.rei_id AND c7.column_name = 'rei_presupuesto_externo'
LEFT JOIN win c8 ON c8.rei_id = r.rei_id AND c8.column_name = 'rei_presupuesto_interno'
LEFT JOIN win c9 ON c9.rei_id = r.rei_id AND c9.column_name = 'rei_num_est_pregrado_proy'
LEFT JOIN win c10 ON c10.rei_id = r.rei_id AND c10.column_name = 'rei_num_alumni_pregrado_proy'
LEFT JOIN win c11 ON c11.rei_id = r.rei_id AND c11.column_name = 'rei_num_est_posgrado_proy'
LEFT JOIN win c12 ON c12.rei_id = r.rei_id AND c12.column_name = 'rei_num_alumni_posgrado_proy'
LEFT JOIN last ON last.rei_id = r.rei_id
