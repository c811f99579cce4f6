SELECT DISTINCT * FROM school_registry
