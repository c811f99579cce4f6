SELECT * FROM libraries
