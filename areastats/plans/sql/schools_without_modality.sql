SELECT * FROM school_registry WHERE regular IS NULL AND special IS NULL AND adult IS NULL
