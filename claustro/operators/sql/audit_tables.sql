WITH u AS (
    SELECT 'universities' AS table_name, 'unique' AS rule, count(*) AS n FROM (
        SELECT cat_id FROM universities GROUP BY cat_id HAVING count(*) > 1
        UNION ALL SELECT cat_id FROM (SELECT min(cat_id) AS cat_id FROM universities WHERE cat_nombre_oficial IS NOT NULL GROUP BY cat_nombre_oficial HAVING count(*) > 1)
        UNION ALL SELECT cat_id FROM (SELECT min(cat_id) AS cat_id FROM universities WHERE cat_siglas IS NOT NULL GROUP BY cat_siglas HAVING count(*) > 1))
    UNION ALL SELECT 'annual_records', 'unique', count(*) FROM (
        SELECT rei_id FROM annual_records GROUP BY rei_id HAVING count(*) > 1
        UNION ALL SELECT min(rei_id) FROM annual_records WHERE rei_cat_id IS NOT NULL AND rei_anio IS NOT NULL GROUP BY rei_cat_id, rei_anio HAVING count(*) > 1)
    UNION ALL SELECT 'research_units', 'unique', count(*) FROM (SELECT uni_id FROM research_units GROUP BY uni_id HAVING count(*) > 1)
    UNION ALL SELECT 'research_projects', 'unique', count(*) FROM (SELECT pry_id FROM research_projects GROUP BY pry_id HAVING count(*) > 1)
), fk AS (
    SELECT 'annual_records' AS table_name, 'foreign_key' AS rule, count(*) AS n FROM annual_records
    WHERE rei_cat_id IS NOT NULL AND rei_cat_id NOT IN (SELECT cat_id FROM universities)
    UNION ALL SELECT 'research_units', 'foreign_key', count(*) FROM research_units
    WHERE uni_rei_id IS NOT NULL AND uni_rei_id NOT IN (SELECT rei_id FROM annual_records)
    UNION ALL SELECT 'research_projects', 'foreign_key', count(*) FROM research_projects
    WHERE pry_rei_id IS NOT NULL AND pry_rei_id NOT IN (SELECT rei_id FROM annual_records)
), c AS (
    SELECT 'universities' AS table_name, 'not_null' AS rule,
           (count(*) FILTER (WHERE cat_nombre_oficial IS NULL) + count(*) FILTER (WHERE cat_siglas IS NULL) + count(*) FILTER (WHERE cat_ciudad IS NULL)) AS n FROM universities
    UNION ALL SELECT 'universities', 'length',
           count(*) FILTER (WHERE length(cat_nombre_oficial) > 200) + count(*) FILTER (WHERE length(cat_siglas) > 10) + count(*) FILTER (WHERE length(cat_ciudad) > 100) FROM universities
    UNION ALL SELECT 'annual_records', 'not_null',
           count(*) FILTER (WHERE rei_cat_id IS NULL) + count(*) FILTER (WHERE rei_anio IS NULL) FROM annual_records
    UNION ALL SELECT 'annual_records', 'check',
           count(*) FILTER (WHERE rei_anio NOT BETWEEN 2020 AND 2050)
           + count(*) FILTER (WHERE rei_pct_presupuesto_inv < 0 OR rei_pct_presupuesto_inv > 100)
           + count(*) FILTER (WHERE rei_total_estudiantes < 0) + count(*) FILTER (WHERE rei_total_personal_academico < 0)
           + count(*) FILTER (WHERE rei_total_personal_phd < 0) + count(*) FILTER (WHERE rei_total_personal_contratado_inv < 0)
           + count(*) FILTER (WHERE rei_total_personal_apoyo < 0) + count(*) FILTER (WHERE rei_presupuesto_externo < 0)
           + count(*) FILTER (WHERE rei_presupuesto_interno < 0) + count(*) FILTER (WHERE rei_num_est_pregrado_proy < 0)
           + count(*) FILTER (WHERE rei_num_alumni_pregrado_proy < 0) + count(*) FILTER (WHERE rei_num_est_posgrado_proy < 0)
           + count(*) FILTER (WHERE rei_num_alumni_posgrado_proy < 0) FROM annual_records
    UNION ALL SELECT 'research_units', 'not_null',
           count(*) FILTER (WHERE uni_rei_id IS NULL) + count(*) FILTER (WHERE uni_nombre IS NULL) + count(*) FILTER (WHERE uni_flag_es_centro IS NULL) FROM research_units
    UNION ALL SELECT 'research_units', 'length',
           count(*) FILTER (WHERE length(uni_nombre) > 200) + count(*) FILTER (WHERE length(uni_area_cobertura) > 200) FROM research_units
    UNION ALL SELECT 'research_units', 'check',
           count(*) FILTER (WHERE uni_num_personal_academico < 0) + count(*) FILTER (WHERE uni_num_personal_apoyo < 0)
           + count(*) FILTER (WHERE uni_presupuesto_anual < 0) FROM research_units
    UNION ALL SELECT 'research_projects', 'not_null',
           count(*) FILTER (WHERE pry_rei_id IS NULL) + count(*) FILTER (WHERE pry_tipo IS NULL) FROM research_projects
    UNION ALL SELECT 'research_projects', 'enum', count(*) FILTER (WHERE pry_tipo NOT IN ('externo', 'interno')) FROM research_projects
    UNION ALL SELECT 'research_projects', 'length',
           count(*) FILTER (WHERE length(pry_codigo) > 50) + count(*) FILTER (WHERE length(pry_titulo) > 300)
           + count(*) FILTER (WHERE length(pry_fuente_financiamiento) > 50) + count(*) FILTER (WHERE length(pry_estado) > 50) FROM research_projects
    UNION ALL SELECT 'research_projects', 'check',
           count(*) FILTER (WHERE pry_num_participantes_internos < 0) + count(*) FILTER (WHERE pry_num_participantes_ext_nac < 0)
           + count(*) FILTER (WHERE pry_num_participantes_ext_int < 0) + count(*) FILTER (WHERE pry_num_estudiantes_pregrado < 0)
           + count(*) FILTER (WHERE pry_num_estudiantes_posgrado < 0) + count(*) FILTER (WHERE pry_monto_financiamiento < 0) FROM research_projects
)
SELECT table_name, rule, n::BIGINT AS n_violations FROM (SELECT * FROM u UNION ALL SELECT * FROM fk UNION ALL SELECT * FROM c) WHERE n > 0
