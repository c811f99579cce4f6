SELECT department_id,
       list_sort(list(DISTINCT department) FILTER (WHERE department IS NOT NULL))
         || CASE WHEN bool_or(department IS NULL) THEN [NULL::VARCHAR] ELSE []::VARCHAR[] END AS departments
FROM library_registry
GROUP BY department_id
HAVING count(DISTINCT department) + max(CASE WHEN department IS NULL THEN 1 ELSE 0 END) > 1
    OR department_id IS NULL
