-- uses: promote_header
SELECT r.path, r.sheet, r.row_no, r.cells[1] AS rule_key,
       coalesce(string_agg(m.column_name, ',' ORDER BY m.column_no), '') AS allowed,
       count(m.column_name)::INT AS allowed_count
FROM sheet_rows r
LEFT JOIN (FROM promote_header
           WHERE column_no > 0
             AND (sheet = 'PL_Plant' OR regexp_full_match(column_name, '[0-9]+'))) m
  ON m.path = r.path AND m.sheet = r.sheet AND m.row_position + 1 = r.row_no
WHERE r.sheet IN ('PL_Plant', 'Stat_cross_ref') AND r.row_no > 0
GROUP BY 1, 2, 3, 4
HAVING r.sheet = 'Stat_cross_ref' OR allowed_count > 0
