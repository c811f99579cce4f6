SELECT 'school' AS source, school_id AS record_id, department_id, department
FROM schools WHERE department_id IS NULL OR department_id NOT IN (SELECT department_id FROM departments)
UNION ALL
SELECT 'library', row_no, department_id, department
FROM library_registry WHERE department_id IS NULL OR department_id NOT IN (SELECT department_id FROM departments)
