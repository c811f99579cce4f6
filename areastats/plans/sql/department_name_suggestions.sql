SELECT source, department_id, registry_department, findings, own_distance,
       best.id AS nearest_department_id, best.name AS nearest_department, best.distance AS nearest_distance
FROM (
    SELECT f.source, f.department_id, f.registry_department, f.findings,
           min(levenshtein(f.name, d.folded)) FILTER (d.department_id = f.department_id) AS own_distance,
           min({{'distance': levenshtein(f.name, d.folded), 'other': d.department_id <> f.department_id,
                'id': d.department_id, 'name': d.department}}) AS best
    FROM (
        SELECT source, department_id, registry_department, count(*) AS findings,
               trim(lower(regexp_replace(strip_accents(replace(replace(registry_department, 'º', 'o'), 'ª', 'a')), '[^\x00-\x7F]', '', 'g')), ' ') AS name
        FROM (SELECT 'library' AS source, department_id, registry_department FROM ({library_name_mismatch})
              UNION ALL
              SELECT 'school', department_id, registry_department FROM ({school_name_mismatch}))
        GROUP BY ALL
    ) f
    CROSS JOIN (
        SELECT *, trim(lower(regexp_replace(strip_accents(replace(replace(department, 'º', 'o'), 'ª', 'a')), '[^\x00-\x7F]', '', 'g')), ' ') AS folded
        FROM departments WHERE department IS NOT NULL AND department_id IS NOT NULL
    ) d
    GROUP BY f.source, f.department_id, f.registry_department, f.findings
)
