SELECT file, row_no, label, value, section_code, section_name, off AS "offset" FROM marked
