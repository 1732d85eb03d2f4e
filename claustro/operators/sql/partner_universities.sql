WITH listed AS (
    SELECT r.rei_cat_id AS cat_id, u.uni_campos_conocimiento AS text,
           CASE WHEN json_valid(u.uni_campos_conocimiento) THEN u.uni_campos_conocimiento::JSON END AS value
    FROM research_units u JOIN annual_records r ON u.uni_rei_id = r.rei_id
    WHERE r.rei_cat_id IN (SELECT cat_id FROM universities WHERE cat_activa)
), parts AS (
    SELECT cat_id, unnest(CASE WHEN json_type(value) = 'ARRAY'
                                AND len(list_filter(json_extract(value, '$[*]'), lambda x: json_type(x) <> 'VARCHAR')) = 0
                               THEN json_extract_string(value, '$[*]') ELSE string_split(text, ',') END) AS part
    FROM listed
), fields AS (
    SELECT DISTINCT cat_id, lower(regexp_replace(part, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS campo FROM parts
), named AS (
    SELECT *, count(*) OVER (PARTITION BY cat_id) AS n FROM fields WHERE campo <> ''
), pairs AS (
    SELECT a.cat_id, b.cat_id AS partner_cat_id, count(*) AS n_comunes, count(*) / (a.n + b.n - count(*)) AS similarity
    FROM named a JOIN named b ON a.campo = b.campo AND a.cat_id <> b.cat_id
    GROUP BY a.cat_id, b.cat_id, a.n, b.n
)
SELECT cat_id, row_number() OVER (PARTITION BY cat_id ORDER BY similarity DESC, partner_cat_id) AS position,
       partner_cat_id, n_comunes, similarity
FROM pairs
QUALIFY position <= 5
