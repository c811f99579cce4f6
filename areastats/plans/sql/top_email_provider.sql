SELECT d.province, d.department_id, d.department, t.email_provider
FROM dept_prov d
JOIN (
    SELECT department_id, email_provider
    FROM (SELECT department_id, email_provider,
                 row_number() OVER (PARTITION BY department_id ORDER BY n DESC, email_provider) AS rn
          FROM (SELECT department_id, email_provider, count(*) AS n
                FROM libraries WHERE email_provider IS NOT NULL AND department_id IS NOT NULL
                GROUP BY department_id, email_provider))
    WHERE rn = 1
) t ON t.department_id = d.department_id
