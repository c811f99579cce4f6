SELECT province, department_id, department,
       1000.0::DOUBLE * schools / population AS schools_per_1000,
       1000.0::DOUBLE * libraries / population AS libraries_per_1000
FROM ({coverage})
WHERE population IS NOT NULL AND population <> 0
