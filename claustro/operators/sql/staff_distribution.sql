WITH v AS (
    SELECT rei_id,
           coalesce(rei_total_personal_phd, 0)::BIGINT AS v1,
           greatest(0, coalesce(rei_total_personal_academico, 0)::BIGINT - coalesce(rei_total_personal_phd, 0))::BIGINT AS v2,
           coalesce(rei_total_personal_contratado_inv, 0)::BIGINT AS v3,
           coalesce(rei_total_personal_apoyo, 0)::BIGINT AS v4
    FROM annual_records
), s AS (
    SELECT rei_id, 1 AS slice, 'phd' AS label, v1 AS value, v1, v2, v3, v4 FROM v
    UNION ALL SELECT rei_id, 2, 'academico_sin_phd', v2, v1, v2, v3, v4 FROM v
    UNION ALL SELECT rei_id, 3, 'contratado_inv', v3, v1, v2, v3, v4 FROM v
    UNION ALL SELECT rei_id, 4, 'apoyo', v4, v1, v2, v3, v4 FROM v
), t AS (
    SELECT *, greatest(v1, 0) + greatest(v2, 0) + greatest(v3, 0) + greatest(v4, 0) AS total,
           (CASE WHEN slice > 1 THEN greatest(v1, 0) ELSE 0 END
            + CASE WHEN slice > 2 THEN greatest(v2, 0) ELSE 0 END
            + CASE WHEN slice > 3 THEN greatest(v3, 0) ELSE 0 END) AS before
    FROM s
)
SELECT rei_id, slice::INTEGER AS slice, label, value, total::BIGINT AS total,
       CASE WHEN total = 0 THEN 0 ELSE floor((value::DOUBLE / total::DOUBLE) * 100 + 0.5) END::BIGINT AS share,
       CASE WHEN value > 0 THEN (before::DOUBLE / total::DOUBLE) * 100 END AS start_pct,
       CASE WHEN value > 0 THEN ((before + value)::DOUBLE / total::DOUBLE) * 100 END AS end_pct
FROM t
