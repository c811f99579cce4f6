SELECT 'kindergarten' AS level, province, department_id, department, pop_kindergarten AS population, kindergartens AS schools FROM ({schools_by_level})
UNION ALL
SELECT 'primary', province, department_id, department, pop_primary, primaries FROM ({schools_by_level})
UNION ALL
SELECT 'secondary', province, department_id, department, pop_secondary, secondaries FROM ({schools_by_level})
