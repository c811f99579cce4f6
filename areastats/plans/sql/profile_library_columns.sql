SELECT 'category' AS "column", category AS value FROM library_registry
UNION
SELECT 'status', status FROM library_registry
