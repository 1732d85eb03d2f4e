WITH s AS (
    SELECT r.rei_id,
           coalesce(r.rei_total_personal_academico, 0)::BIGINT AS dec_acad,
           coalesce(r.rei_total_personal_apoyo, 0)::BIGINT AS dec_apoyo,
           sum(coalesce(u.uni_num_personal_academico, 0))::BIGINT AS asg_acad,
           sum(coalesce(u.uni_num_personal_apoyo, 0))::BIGINT AS asg_apoyo
    FROM annual_records r JOIN research_units u ON u.uni_rei_id = r.rei_id
    GROUP BY r.rei_id, r.rei_total_personal_academico, r.rei_total_personal_apoyo
)
SELECT rei_id, 'W01' AS rule, dec_acad AS declared, asg_acad AS assigned FROM s WHERE asg_acad > dec_acad
UNION ALL
SELECT rei_id, 'W02', dec_apoyo, asg_apoyo FROM s WHERE asg_apoyo > dec_apoyo
