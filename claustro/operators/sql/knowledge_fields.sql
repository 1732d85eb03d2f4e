WITH listed AS (
    SELECT u.uni_id, r.rei_anio, r.rei_cat_id, coalesce(u.uni_presupuesto_anual, 0) AS budget, u.uni_campos_conocimiento AS text,
           CASE WHEN json_valid(u.uni_campos_conocimiento) THEN u.uni_campos_conocimiento::JSON END AS value
    FROM research_units u JOIN annual_records r ON u.uni_rei_id = r.rei_id JOIN universities c ON r.rei_cat_id = c.cat_id
), parts AS (
    SELECT *, unnest(CASE WHEN json_type(value) = 'ARRAY'
                           AND len(list_filter(json_extract(value, '$[*]'), lambda x: json_type(x) <> 'VARCHAR')) = 0
                          THEN json_extract_string(value, '$[*]') ELSE string_split(text, ',') END) AS part
    FROM listed
), named AS (
    SELECT DISTINCT uni_id, rei_anio, rei_cat_id, budget,
           lower(regexp_replace(part, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS campo
    FROM parts
)
SELECT campo, rei_anio, count(*) AS n_unidades, count(DISTINCT rei_cat_id) AS n_universidades, sum(budget) AS presupuesto
FROM named WHERE campo <> ''
GROUP BY campo, rei_anio
