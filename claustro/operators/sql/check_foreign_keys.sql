SELECT 'annual_records' AS table_name, rei_id AS row_id, rei_cat_id AS parent_id FROM annual_records
WHERE rei_cat_id IS NOT NULL AND rei_cat_id NOT IN (SELECT cat_id FROM universities)
UNION ALL
SELECT 'research_units', uni_id, uni_rei_id FROM research_units
WHERE uni_rei_id IS NOT NULL AND uni_rei_id NOT IN (SELECT rei_id FROM annual_records)
UNION ALL
SELECT 'research_projects', pry_id, pry_rei_id FROM research_projects
WHERE pry_rei_id IS NOT NULL AND pry_rei_id NOT IN (SELECT rei_id FROM annual_records)
