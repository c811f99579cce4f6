SELECT * FROM schools
