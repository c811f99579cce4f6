SELECT d.province, d.department_id, d.department, t.rank, t.email_provider, t.libraries, t.share
FROM dept_prov d
JOIN (
    SELECT department_id, email_provider, n AS libraries, n / sum(n) OVER (PARTITION BY department_id) AS share,
           row_number() OVER (PARTITION BY department_id ORDER BY n DESC, email_provider) AS rank
    FROM (SELECT department_id, email_provider, count(*) AS n
          FROM libraries WHERE email_provider IS NOT NULL AND department_id IS NOT NULL
          GROUP BY department_id, email_provider)
) t ON t.department_id = d.department_id
WHERE t.rank <= 3
