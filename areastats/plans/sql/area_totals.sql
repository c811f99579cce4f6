SELECT a.level, a.province_id, a.province, a.department_id, a.department,
       (SELECT count(DISTINCT s.school_id)
        FROM schools s JOIN ({coverage}) c
          ON c.department_id = CASE WHEN s.department_id BETWEEN 2000 AND 2999 THEN 2000 ELSE s.department_id END
        WHERE (a.department_id IS NULL OR c.department_id = a.department_id)
          AND (a.province_id IS NULL OR c.department_id // 1000 = a.province_id)) AS schools,
       a.libraries, a.population
FROM (
    SELECT 'department' AS level, department_id // 1000 AS province_id, province, department_id, department,
           libraries, population
    FROM ({coverage})
    UNION ALL
    SELECT 'province', department_id // 1000, province, NULL, NULL, sum(libraries)::BIGINT, sum(population)::BIGINT
    FROM ({coverage}) GROUP BY 2, 3
    UNION ALL
    SELECT 'country', NULL, NULL, NULL, NULL, sum(libraries)::BIGINT, sum(population)::BIGINT
    FROM ({coverage}) HAVING count(*) > 0
) a
