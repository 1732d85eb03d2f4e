WITH newest AS (
    SELECT cat_id, rei_id FROM annual_records JOIN universities ON rei_cat_id = cat_id
    QUALIFY row_number() OVER (PARTITION BY cat_id ORDER BY rei_anio DESC, rei_id DESC) = 1
), taken AS (
    SELECT cat_id, pry_fecha_inicio AS first_day, pry_fecha_fin AS last_day, coalesce(pry_monto_financiamiento, 0)::DOUBLE AS amount
    FROM newest JOIN research_projects ON pry_rei_id = rei_id
), running AS (
    SELECT cat_id, unnest(range(year(first_day), year(last_day) + 1))::INTEGER AS anio, first_day, last_day, amount
    FROM taken WHERE last_day > first_day
)
SELECT cat_id, anio, count(*) AS n_proyectos,
       sum(amount * (date_diff('day', greatest(first_day, make_date(anio, 1, 1)), least(last_day, make_date(anio, 12, 31))) + 1)
           / (date_diff('day', first_day, last_day) + 1)) AS monto
FROM running GROUP BY cat_id, anio
UNION ALL
SELECT cat_id, NULL, count(*), sum(amount) FROM taken WHERE NOT coalesce(last_day > first_day, false) GROUP BY cat_id
