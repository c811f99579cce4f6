SELECT l.row_no, l.department_id, l.department AS registry_department, d.department AS model_department
FROM library_registry l JOIN departments d ON l.department_id = d.department_id
WHERE lower(regexp_replace(strip_accents(replace(replace(l.department, 'º', 'o'), 'ª', 'a')), '[^\x00-\x7F]', '', 'g'))
   <> lower(regexp_replace(strip_accents(replace(replace(d.department, 'º', 'o'), 'ª', 'a')), '[^\x00-\x7F]', '', 'g'))
