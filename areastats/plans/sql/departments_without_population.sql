SELECT department_id, department, province_id, pop_total,
       (coalesce(pop_kindergarten, 0) + coalesce(pop_primary, 0) + coalesce(pop_secondary, 0))::BIGINT AS school_age_population,
       CASE WHEN pop_total IS NULL THEN 'missing_total'
            WHEN pop_total = 0 THEN 'zero_total'
            ELSE 'no_school_age_rows' END AS reason
FROM departments
WHERE pop_total IS NULL OR pop_total = 0
   OR coalesce(pop_kindergarten, 0) + coalesce(pop_primary, 0) + coalesce(pop_secondary, 0) = 0
