WITH b AS (
    SELECT rei_id, coalesce(rei_presupuesto_interno, 0)::DOUBLE AS i, coalesce(rei_presupuesto_externo, 0)::DOUBLE AS e
    FROM annual_records
)
SELECT rei_id,
       least(100.0, greatest(0.0, (i / greatest(1.0, i, e)) * 100)) AS pct_interno,
       least(100.0, greatest(0.0, (e / greatest(1.0, i, e)) * 100)) AS pct_externo
FROM b
