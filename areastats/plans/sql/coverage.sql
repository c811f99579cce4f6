SELECT c.province, c.department_id::BIGINT AS department_id, c.department,
       coalesce(s.n, 0)::BIGINT AS schools, coalesce(l.n, 0)::BIGINT AS libraries, c.population::BIGINT AS population
FROM (
    SELECT province, department_id, department, pop_total AS population
    FROM dept_prov WHERE NOT (department_id BETWEEN 2000 AND 2999)
    UNION ALL
    SELECT 'Ciudad Autónoma de Buenos Aires', 2000, 'CABA',
           (SELECT sum(pop_total) FROM departments WHERE department_id BETWEEN {capital_from} AND 2999)
) c
LEFT JOIN (
    SELECT CASE WHEN department_id BETWEEN 2000 AND 2999 THEN 2000 ELSE department_id END AS area,
           count(DISTINCT school_id) AS n
    FROM schools GROUP BY 1
) s ON s.area = c.department_id
LEFT JOIN (
    SELECT CASE WHEN department_id BETWEEN 2000 AND 2999 THEN 2000 ELSE department_id END AS area, count(*) AS n
    FROM libraries GROUP BY 1
) l ON l.area = c.department_id
