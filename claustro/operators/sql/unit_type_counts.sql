SELECT r.rei_id,
       count(u.uni_id) FILTER (WHERE u.uni_flag_es_centro)::BIGINT AS n_centros,
       count(u.uni_id) FILTER (WHERE NOT u.uni_flag_es_centro)::BIGINT AS n_institutos
FROM annual_records r LEFT JOIN research_units u ON u.uni_rei_id = r.rei_id
GROUP BY r.rei_id
