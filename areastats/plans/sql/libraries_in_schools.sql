SELECT DISTINCT l.id AS row_no, s.id AS school_id
FROM addresses l JOIN addresses s ON l.code = s.code AND l.address = s.address
WHERE l.source = 'library' AND s.source = 'school' AND l.address <> ''
