SELECT p.pry_fuente_financiamiento, r.rei_anio, count(*)::BIGINT AS n_proyectos,
       sum(coalesce(p.pry_monto_financiamiento, 0)) AS monto_total
FROM research_projects p JOIN annual_records r ON p.pry_rei_id = r.rei_id
GROUP BY ALL
