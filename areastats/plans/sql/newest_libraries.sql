SELECT d.province, d.department_id, d.department, t.rank, t.row_no, t.name, t.founded_year
FROM dept_prov d
JOIN (
    SELECT r.department_id, r.row_no, r.name, l.founded_year,
           row_number() OVER (PARTITION BY r.department_id ORDER BY l.founded_year DESC, r.row_no) AS rank
    FROM (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS library_id FROM library_registry) r
    JOIN libraries l ON l.library_id = r.library_id
    WHERE l.founded_year IS NOT NULL
) t ON t.department_id = d.department_id
WHERE t.rank <= 3
