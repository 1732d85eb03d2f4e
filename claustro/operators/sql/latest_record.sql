SELECT c.cat_siglas, r.rei_anio AS anio, max(r.rei_id) AS rei_id, count(*)::BIGINT AS n_records
FROM annual_records r JOIN universities c ON r.rei_cat_id = c.cat_id
GROUP BY c.cat_siglas, r.rei_anio
