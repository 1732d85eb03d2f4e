SELECT rei_id,
       CASE WHEN coalesce(rei_total_personal_academico, 0) = 0 THEN 0
            ELSE floor((coalesce(rei_total_personal_phd, 0)::DOUBLE / rei_total_personal_academico::DOUBLE) * 100 + 0.5)
       END::BIGINT AS phd_share
FROM annual_records
