-- Every filled cell, with the row in which its sheet has the header.
SELECT * FROM (
    SELECT path, sheet, row_no, if(sheet = 'Stat_definitions', 2, 0) AS header_row,
           generate_subscripts(cells, 1)::INT - 1 AS column_no, unnest(cells) AS cell_value
    FROM sheet_rows
)
WHERE cell_value IS NOT NULL
