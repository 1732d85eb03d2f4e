SELECT 'universities' AS table_name, 'cat_id' AS key_name, cat_id::VARCHAR AS key_value, count(*)::BIGINT AS n_rows FROM universities GROUP BY cat_id HAVING count(*) > 1
UNION ALL SELECT 'universities', 'cat_nombre_oficial', cat_nombre_oficial, count(*) FROM universities WHERE cat_nombre_oficial IS NOT NULL GROUP BY cat_nombre_oficial HAVING count(*) > 1
UNION ALL SELECT 'universities', 'cat_siglas', cat_siglas, count(*) FROM universities WHERE cat_siglas IS NOT NULL GROUP BY cat_siglas HAVING count(*) > 1
UNION ALL SELECT 'annual_records', 'rei_id', rei_id::VARCHAR, count(*) FROM annual_records GROUP BY rei_id HAVING count(*) > 1
UNION ALL SELECT 'annual_records', 'rei_cat_id,rei_anio', rei_cat_id::VARCHAR || ',' || rei_anio::VARCHAR, count(*) FROM annual_records WHERE rei_cat_id IS NOT NULL AND rei_anio IS NOT NULL GROUP BY rei_cat_id, rei_anio HAVING count(*) > 1
UNION ALL SELECT 'research_units', 'uni_id', uni_id::VARCHAR, count(*) FROM research_units GROUP BY uni_id HAVING count(*) > 1
UNION ALL SELECT 'research_projects', 'pry_id', pry_id::VARCHAR, count(*) FROM research_projects GROUP BY pry_id HAVING count(*) > 1
