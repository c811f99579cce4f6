SELECT d.province, d.department_id, d.department,
       count(DISTINCT CASE WHEN sl.level_id = 0 THEN s.school_id END)::BIGINT AS kindergartens, d.pop_kindergarten,
       count(DISTINCT CASE WHEN sl.level_id = 1 THEN s.school_id END)::BIGINT AS primaries, d.pop_primary,
       count(DISTINCT CASE WHEN sl.level_id = 2 THEN s.school_id END)::BIGINT AS secondaries, d.pop_secondary
FROM dept_prov d
LEFT JOIN schools s ON s.department_id = d.department_id
LEFT JOIN {school_levels} sl ON sl.school_id = s.school_id
WHERE d.department_id <> 2000
GROUP BY d.province, d.department_id, d.department, d.pop_kindergarten, d.pop_primary, d.pop_secondary
