SELECT d.province, d.department_id, d.department, t.libraries, t.localities, t.addresses, t.email_providers
FROM dept_prov d
JOIN (
    SELECT r.department_id, count(*) AS libraries, count(DISTINCT r.locality) AS localities,
           count(DISTINCT r.address) AS addresses, count(DISTINCT l.email_provider) AS email_providers
    FROM (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS library_id FROM library_registry) r
    JOIN libraries l ON l.library_id = r.library_id
    GROUP BY r.department_id
) t ON t.department_id = d.department_id
