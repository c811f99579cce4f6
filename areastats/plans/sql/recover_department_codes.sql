SELECT r.source, r.record_id, r.province, r.department, r.registry_code, count(DISTINCT c.department_id) AS candidates,
       CASE count(DISTINCT c.department_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       CASE WHEN count(DISTINCT c.department_id) = 1 THEN min(c.department_id) END AS department_id
FROM unplaced r LEFT JOIN (
    SELECT d.department_id, match_names.key AS department_key, p.key AS province_key
    FROM departments d
    JOIN match_names ON match_names.name = d.department
    JOIN library_registry l ON l.province_id = d.province_id
    JOIN match_names p ON p.name = l.province
) c ON c.department_key = (SELECT key FROM match_names WHERE name = r.department)
   AND c.province_key = (SELECT key FROM match_names WHERE name = r.province)
GROUP BY ALL
