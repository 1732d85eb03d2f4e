WITH RECURSIVE valid AS (
    SELECT *, row_number() OVER (ORDER BY cat_id) AS place FROM universities
    WHERE cat_nombre_oficial IS NOT NULL AND cat_siglas IS NOT NULL AND cat_ciudad IS NOT NULL
      AND length(cat_nombre_oficial) <= 200 AND length(cat_siglas) <= 10 AND length(cat_ciudad) <= 100
), loaded AS (
    SELECT 0::BIGINT AS place, []::VARCHAR[] AS names, []::VARCHAR[] AS acronyms, false AS loads
    UNION ALL
    SELECT place, CASE WHEN free THEN list_append(names, cat_nombre_oficial) ELSE names END,
           CASE WHEN free THEN list_append(acronyms, cat_siglas) ELSE acronyms END, free
    FROM (SELECT v.*, names, acronyms,
                 NOT list_contains(names, cat_nombre_oficial) AND NOT list_contains(acronyms, cat_siglas) AS free
          FROM loaded l JOIN valid v ON v.place = l.place + 1)
)
SELECT cat_id, cat_nombre_oficial, cat_siglas, cat_ciudad, coalesce(cat_activa, true) AS cat_activa
FROM valid JOIN loaded USING (place) WHERE loads
