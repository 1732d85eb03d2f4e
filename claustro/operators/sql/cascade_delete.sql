WITH deleted AS (
    SELECT DISTINCT d.rei_id FROM deletion_requests d JOIN annual_records r ON r.rei_id = d.rei_id
)
SELECT 'annual_records' AS table_name, count(*)::BIGINT AS row_count FROM annual_records WHERE rei_id NOT IN (SELECT rei_id FROM deleted)
UNION ALL SELECT 'research_units', count(*)::BIGINT FROM research_units
WHERE uni_rei_id IS NULL OR uni_rei_id NOT IN (SELECT rei_id FROM deleted)
UNION ALL SELECT 'research_projects', count(*)::BIGINT FROM research_projects
WHERE pry_rei_id IS NULL OR pry_rei_id NOT IN (SELECT rei_id FROM deleted)
