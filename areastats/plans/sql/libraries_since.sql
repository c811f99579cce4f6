SELECT d.province, d.department_id, d.department,
       count(CASE WHEN l.founded_year >= 1950 THEN 1 END)::BIGINT AS libraries
FROM dept_prov d LEFT JOIN libraries l ON l.department_id = d.department_id
WHERE NOT coalesce(starts_with(d.department, 'Comuna'), false)
GROUP BY d.province, d.department_id, d.department
