SELECT * FROM school_levels
