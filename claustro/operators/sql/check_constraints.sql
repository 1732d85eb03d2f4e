WITH rules AS (
    SELECT 'universities' AS table_name, cat_id AS row_id, 'cat_nombre_oficial' AS column_name, 'not_null' AS rule FROM universities WHERE cat_nombre_oficial IS NULL
    UNION ALL SELECT 'universities', cat_id, 'cat_siglas', 'not_null' FROM universities WHERE cat_siglas IS NULL
    UNION ALL SELECT 'universities', cat_id, 'cat_ciudad', 'not_null' FROM universities WHERE cat_ciudad IS NULL
    UNION ALL SELECT 'universities', cat_id, 'cat_nombre_oficial', 'length' FROM universities WHERE length(cat_nombre_oficial) > 200
    UNION ALL SELECT 'universities', cat_id, 'cat_siglas', 'length' FROM universities WHERE length(cat_siglas) > 10
    UNION ALL SELECT 'universities', cat_id, 'cat_ciudad', 'length' FROM universities WHERE length(cat_ciudad) > 100
    UNION ALL SELECT 'annual_records', rei_id, 'rei_cat_id', 'not_null' FROM annual_records WHERE rei_cat_id IS NULL
    UNION ALL SELECT 'annual_records', rei_id, 'rei_anio', 'not_null' FROM annual_records WHERE rei_anio IS NULL
    UNION ALL SELECT 'annual_records', rei_id, 'rei_anio', 'check' FROM annual_records WHERE rei_anio NOT BETWEEN 2020 AND 2050
    UNION ALL SELECT 'annual_records', rei_id, 'rei_pct_presupuesto_inv', 'check' FROM annual_records WHERE rei_pct_presupuesto_inv < 0 OR rei_pct_presupuesto_inv > 100
    UNION ALL SELECT 'annual_records', rei_id, 'rei_total_estudiantes', 'check' FROM annual_records WHERE rei_total_estudiantes < 0
    UNION ALL SELECT 'annual_records', rei_id, 'rei_total_personal_academico', 'check' FROM annual_records WHERE rei_total_personal_academico < 0
    UNION ALL SELECT 'annual_records', rei_id, 'rei_total_personal_phd', 'check' FROM annual_records WHERE rei_total_personal_phd < 0
    UNION ALL SELECT 'annual_records', rei_id, 'rei_total_personal_contratado_inv', 'check' FROM annual_records WHERE rei_total_personal_contratado_inv < 0
    UNION ALL SELECT 'annual_records', rei_id, 'rei_total_personal_apoyo', 'check' FROM annual_records WHERE rei_total_personal_apoyo < 0
    UNION ALL SELECT 'annual_records', rei_id, 'rei_presupuesto_externo', 'check' FROM annual_records WHERE rei_presupuesto_externo < 0
    UNION ALL SELECT 'annual_records', rei_id, 'rei_presupuesto_interno', 'check' FROM annual_records WHERE rei_presupuesto_interno < 0
    UNION ALL SELECT 'annual_records', rei_id, 'rei_num_est_pregrado_proy', 'check' FROM annual_records WHERE rei_num_est_pregrado_proy < 0
    UNION ALL SELECT 'annual_records', rei_id, 'rei_num_alumni_pregrado_proy', 'check' FROM annual_records WHERE rei_num_alumni_pregrado_proy < 0
    UNION ALL SELECT 'annual_records', rei_id, 'rei_num_est_posgrado_proy', 'check' FROM annual_records WHERE rei_num_est_posgrado_proy < 0
    UNION ALL SELECT 'annual_records', rei_id, 'rei_num_alumni_posgrado_proy', 'check' FROM annual_records WHERE rei_num_alumni_posgrado_proy < 0
    UNION ALL SELECT 'research_units', uni_id, 'uni_rei_id', 'not_null' FROM research_units WHERE uni_rei_id IS NULL
    UNION ALL SELECT 'research_units', uni_id, 'uni_nombre', 'not_null' FROM research_units WHERE uni_nombre IS NULL
    UNION ALL SELECT 'research_units', uni_id, 'uni_flag_es_centro', 'not_null' FROM research_units WHERE uni_flag_es_centro IS NULL
    UNION ALL SELECT 'research_units', uni_id, 'uni_nombre', 'length' FROM research_units WHERE length(uni_nombre) > 200
    UNION ALL SELECT 'research_units', uni_id, 'uni_area_cobertura', 'length' FROM research_units WHERE length(uni_area_cobertura) > 200
    UNION ALL SELECT 'research_units', uni_id, 'uni_num_personal_academico', 'check' FROM research_units WHERE uni_num_personal_academico < 0
    UNION ALL SELECT 'research_units', uni_id, 'uni_num_personal_apoyo', 'check' FROM research_units WHERE uni_num_personal_apoyo < 0
    UNION ALL SELECT 'research_units', uni_id, 'uni_presupuesto_anual', 'check' FROM research_units WHERE uni_presupuesto_anual < 0
    UNION ALL SELECT 'research_projects', pry_id, 'pry_rei_id', 'not_null' FROM research_projects WHERE pry_rei_id IS NULL
    UNION ALL SELECT 'research_projects', pry_id, 'pry_tipo', 'not_null' FROM research_projects WHERE pry_tipo IS NULL
    UNION ALL SELECT 'research_projects', pry_id, 'pry_tipo', 'enum' FROM research_projects WHERE pry_tipo NOT IN ('externo', 'interno')
    UNION ALL SELECT 'research_projects', pry_id, 'pry_codigo', 'length' FROM research_projects WHERE length(pry_codigo) > 50
    UNION ALL SELECT 'research_projects', pry_id, 'pry_titulo', 'length' FROM research_projects WHERE length(pry_titulo) > 300
    UNION ALL SELECT 'research_projects', pry_id, 'pry_fuente_financiamiento', 'length' FROM research_projects WHERE length(pry_fuente_financiamiento) > 50
    UNION ALL SELECT 'research_projects', pry_id, 'pry_estado', 'length' FROM research_projects WHERE length(pry_estado) > 50
    UNION ALL SELECT 'research_projects', pry_id, 'pry_num_participantes_internos', 'check' FROM research_projects WHERE pry_num_participantes_internos < 0
    UNION ALL SELECT 'research_projects', pry_id, 'pry_num_participantes_ext_nac', 'check' FROM research_projects WHERE pry_num_participantes_ext_nac < 0
    UNION ALL SELECT 'research_projects', pry_id, 'pry_num_participantes_ext_int', 'check' FROM research_projects WHERE pry_num_participantes_ext_int < 0
    UNION ALL SELECT 'research_projects', pry_id, 'pry_num_estudiantes_pregrado', 'check' FROM research_projects WHERE pry_num_estudiantes_pregrado < 0
    UNION ALL SELECT 'research_projects', pry_id, 'pry_num_estudiantes_posgrado', 'check' FROM research_projects WHERE pry_num_estudiantes_posgrado < 0
    UNION ALL SELECT 'research_projects', pry_id, 'pry_monto_financiamiento', 'check' FROM research_projects WHERE pry_monto_financiamiento < 0
)
SELECT table_name, row_id, column_name, rule FROM rules
