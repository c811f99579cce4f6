SELECT file, census_code, department, coalesce(candidates, 0)::BIGINT AS candidates, department_id,
       CASE WHEN candidates IS NULL THEN 'unmatched' WHEN candidates = 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM recoded
WHERE starts_with(department, 'Comuna ')
