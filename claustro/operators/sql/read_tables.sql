SELECT 'universities' AS table_name, count(*)::BIGINT AS row_count FROM universities
UNION ALL SELECT 'annual_records', count(*)::BIGINT FROM annual_records
UNION ALL SELECT 'research_units', count(*)::BIGINT FROM research_units
UNION ALL SELECT 'research_projects', count(*)::BIGINT FROM research_projects
