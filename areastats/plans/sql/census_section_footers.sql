SELECT mk.file, mk.department_id, f.footer_row_no,
       CASE WHEN regexp_full_match(f.footer_value, '[+-]?[0-9]+') THEN TRY_CAST(f.footer_value AS BIGINT) END AS printed_total,
       coalesce(dc.n, 0)::BIGINT AS detail_rows
FROM markers mk
LEFT JOIN footers f ON mk.file = f.file AND mk.marker_row = f.marker_row
LEFT JOIN (SELECT file, marker_row, count(*) AS n FROM details GROUP BY file, marker_row) dc
       ON mk.file = dc.file AND mk.marker_row = dc.marker_row
