WITH units AS (
    SELECT lower(concat_ws(' ', coalesce(c.cat_siglas, ''), coalesce(u.uni_nombre, ''),
                           coalesce(u.uni_campos_conocimiento, ''), coalesce(u.uni_area_cobertura, ''))) AS text
    FROM research_units u
    JOIN annual_records r ON u.uni_rei_id = r.rei_id
    JOIN universities c ON r.rei_cat_id = c.cat_id
), q AS (
    SELECT DISTINCT search_id,
           lower(regexp_replace(coalesce(query_text, ''), '^[\s\p{Z}\x{FEFF}\x{0B}]+|[\s\p{Z}\x{FEFF}\x{0B}]+$', '', 'g')) AS q
    FROM unit_searches
)
SELECT q.search_id,
       (SELECT count(*) FROM units WHERE q.q = '' OR contains(units.text, q.q))::BIGINT AS n_matches
FROM q
