SELECT file, department_id, department, pop_kindergarten, pop_primary, pop_secondary, pop_total FROM population
