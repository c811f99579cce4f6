SELECT mk.file, mk.department_id, mk.department,
       CASE WHEN regexp_full_match(f.footer_value, '[+-]?[0-9]+') THEN TRY_CAST(f.footer_value AS BIGINT) END AS printed_total,
       coalesce(dc.counted, 0)::BIGINT AS counted_total,
       (CASE WHEN regexp_full_match(f.footer_value, '[+-]?[0-9]+') THEN TRY_CAST(f.footer_value AS BIGINT) END
        - coalesce(dc.counted, 0))::BIGINT AS difference
FROM markers mk
LEFT JOIN footers f ON mk.file = f.file AND mk.marker_row = f.marker_row
LEFT JOIN (SELECT file, marker_row, sum(people) AS counted FROM details GROUP BY file, marker_row) dc
       ON mk.file = dc.file AND mk.marker_row = dc.marker_row
WHERE printed_total IS NULL OR difference <> 0
