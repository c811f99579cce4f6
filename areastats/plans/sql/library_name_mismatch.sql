SELECT l.row_no, l.department_id, l.department AS registry_department, d.department AS model_department
FROM library_registry l JOIN departments d ON l.department_id = d.department_id
WHERE lower(l.department) <> lower(d.department)
