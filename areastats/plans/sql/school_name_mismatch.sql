SELECT s.school_id, s.department_id, s.department AS registry_department, d.department AS model_department
FROM schools s JOIN departments d ON s.department_id = d.department_id
WHERE lower(s.department) <> lower(d.department)
