SELECT d.province_id, d.province, count(*)::BIGINT AS libraries
FROM libraries l JOIN dept_prov d ON l.department_id = d.department_id
GROUP BY d.province_id, d.province
