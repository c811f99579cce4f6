-- The six model tables, written independently of the DataFrame pipeline, as
-- common table expressions that the report queries below build on.
kept AS (
    SELECT * FROM school_registry
    WHERE coalesce(regular = 1, false)
      AND (coalesce(has_kindergarten = 1, false) OR coalesce(has_primary = 1, false)
           OR coalesce(has_secondary = 1, false) OR coalesce(has_technical = 1, false))
),
schools AS (
    SELECT DISTINCT school_id, department_id, department FROM kept
),
school_levels AS (
    SELECT school_id, 0::BIGINT AS level_id FROM kept WHERE has_kindergarten = 1
    UNION
    SELECT school_id, 1::BIGINT FROM kept WHERE has_primary = 1
    UNION
    SELECT school_id, 2::BIGINT FROM kept WHERE has_secondary = 1 OR has_technical = 1
),
libraries AS (
    SELECT (row_number() OVER (ORDER BY row_no) - 1)::BIGINT AS library_id,
           department_id,
           department,
           nullif(regexp_extract(email, '@([^@.]*)\.[^@]*$', 1), '') AS email_provider,
           CASE WHEN regexp_full_match(substr(founded, 1, 4), '[0-9]{4}')
                THEN CAST(substr(founded, 1, 4) AS BIGINT) END AS founded_year
    FROM library_registry
),
provinces AS (
    SELECT province_id, province
    FROM (SELECT province_id, province,
                 row_number() OVER (PARTITION BY province_id ORDER BY row_no) AS rn
          FROM library_registry WHERE province_id IS NOT NULL)
    WHERE rn = 1
),
markers AS (
    SELECT file, row_no AS marker_row, CAST(right(label, 5) AS BIGINT) AS department_id, value AS department
    FROM census_cells
    WHERE starts_with(label, 'AREA') AND regexp_matches(label, '[0-9]{5}$')
),
marked AS (
    SELECT c.file, c.row_no, c.label, c.value, m.marker_row,
           m.department_id AS section_code, m.department AS section_name,
           c.row_no - m.marker_row AS off
    FROM census_cells c ASOF JOIN markers m ON c.file = m.file AND c.row_no >= m.marker_row
),
footers AS (
    SELECT file, marker_row, arg_min_null(value, row_no) AS footer_value, min(row_no) AS footer_row_no
    FROM marked
    WHERE off >= 3 AND NOT coalesce(regexp_full_match(label, '[+-]?[0-9]+'), false)
    GROUP BY file, marker_row
),
details AS (
    SELECT m.file, m.marker_row,
           TRY_CAST(m.label AS BIGINT) AS age,
           coalesce(CASE WHEN regexp_full_match(m.value, '[+-]?[0-9]+') THEN TRY_CAST(m.value AS BIGINT) END, 0) AS people
    FROM marked m LEFT JOIN footers f ON m.file = f.file AND m.marker_row = f.marker_row
    WHERE m.off >= 3 AND (f.footer_row_no IS NULL OR m.row_no < f.footer_row_no)
),
band_sums AS (
    SELECT file, marker_row,
           sum(CASE WHEN age BETWEEN 1 AND 5 THEN people END) AS k,
           sum(CASE WHEN age BETWEEN 6 AND 12 THEN people END) AS p,
           sum(CASE WHEN age BETWEEN 13 AND 18 THEN people END) AS s
    FROM details GROUP BY file, marker_row
),
population AS (
    SELECT mk.file, mk.department_id, mk.department,
           coalesce(b.k, 0)::BIGINT AS pop_kindergarten,
           coalesce(b.p, 0)::BIGINT AS pop_primary,
           coalesce(b.s, 0)::BIGINT AS pop_secondary,
           CASE WHEN regexp_full_match(f.footer_value, '[+-]?[0-9]+') THEN TRY_CAST(f.footer_value AS BIGINT) END AS pop_total
    FROM markers mk
    LEFT JOIN band_sums b ON mk.file = b.file AND mk.marker_row = b.marker_row
    LEFT JOIN footers f ON mk.file = f.file AND mk.marker_row = f.marker_row
),
commune_codes AS (
    SELECT department, min(department_id) AS code, count(DISTINCT department_id) AS candidates
    FROM schools
    WHERE department_id IS NOT NULL AND starts_with(department, 'Comuna ')
    GROUP BY department
),
recoded AS (
    SELECT p.file, p.department_id AS census_code,
           CASE WHEN starts_with(p.department, 'Comuna ') THEN coalesce(c.code, p.department_id)
                ELSE p.department_id END AS department_id,
           p.department, c.candidates,
           p.pop_kindergarten, p.pop_primary, p.pop_secondary, p.pop_total
    FROM population p
    LEFT JOIN commune_codes c ON starts_with(p.department, 'Comuna ') AND c.department = p.department
),
folded AS (
    SELECT department_id,
           regexp_replace(strip_accents(replace(replace(department, 'º', 'o'), 'ª', 'a')), '[^\x00-\x7F]', '', 'g') AS department,
           department_id // 1000 AS province_id,
           pop_kindergarten, pop_primary, pop_secondary, pop_total
    FROM recoded
),
with_added AS (
    SELECT * FROM folded
    UNION ALL
    SELECT 2000, 'CABA', 2,
           sum(pop_kindergarten)::BIGINT, sum(pop_primary)::BIGINT, sum(pop_secondary)::BIGINT, sum(pop_total)::BIGINT
    FROM folded WHERE department_id BETWEEN 2000 AND 2999
    UNION ALL
    SELECT 94028, 'Antártida Argentina', 94, 0, 0, 0, 0
),
departments AS (
    SELECT CASE WHEN province_id = 94 AND department = 'Ushuaia' THEN 94014
                WHEN province_id = 94 AND department = 'Rio Grande' THEN 94007
                ELSE department_id END::BIGINT AS department_id,
           department, province_id::BIGINT AS province_id,
           pop_kindergarten::BIGINT AS pop_kindergarten, pop_primary::BIGINT AS pop_primary,
           pop_secondary::BIGINT AS pop_secondary, pop_total::BIGINT AS pop_total
    FROM with_added
),
dept_prov AS (
    SELECT d.*, p.province FROM departments d JOIN provinces p ON d.province_id = p.province_id
)
,
school_levels_first_flag AS (
    SELECT school_id, 0::BIGINT AS level_id FROM kept WHERE has_kindergarten = 1
    UNION
    SELECT school_id, 1::BIGINT FROM kept WHERE has_primary = 1
    UNION
    SELECT school_id, 2::BIGINT FROM kept WHERE has_secondary = 1
),
obs AS (
    SELECT d.province_id, d.province, d.department_id, count(DISTINCT s.school_id) AS v
    FROM dept_prov d JOIN schools s ON s.department_id = d.department_id
    GROUP BY d.province_id, d.province, d.department_id
)
,
-- Names and addresses as they are compared: no accents, lower case, no outer spaces; empty ones equal nothing.
match_names AS (
    SELECT name, nullif(trim(lower(regexp_replace(
        strip_accents(replace(replace(name, 'º', 'o'), 'ª', 'a')), '[^\x00-\x7F]', '', 'g'))), '') AS key
    FROM (
        SELECT department AS name FROM departments UNION SELECT department FROM school_registry
        UNION SELECT department FROM library_registry UNION SELECT province FROM school_registry
        UNION SELECT province FROM library_registry UNION SELECT address FROM school_registry
        UNION SELECT address FROM library_registry
    ) WHERE name IS NOT NULL
),
addresses AS (
    SELECT source, id, CASE WHEN department_id BETWEEN 2000 AND 2999 THEN 2000 ELSE department_id END AS code,
           regexp_replace(key, ' +', ' ', 'g') AS address
    FROM (
        SELECT 'library' AS source, row_no AS id, department_id, address FROM library_registry
        UNION ALL SELECT 'school', school_id, department_id, address FROM school_registry
    ) r JOIN match_names ON name = r.address
),
unplaced AS (
    SELECT DISTINCT * FROM (
        SELECT 'school' AS source, school_id AS record_id, province, department, department_id AS registry_code FROM school_registry
        UNION ALL SELECT 'library', row_no, province, department, department_id FROM library_registry
    ) WHERE registry_code IS NULL OR registry_code NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
)
