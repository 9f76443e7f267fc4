-- uses: promote_header, allowed_plants
WITH lines AS (
    SELECT path, sheet, row_no - 1 AS row_position, cells[1] AS product_line FROM sheet_rows
    WHERE sheet = 'PL_Plant' AND row_no > 0 AND cells[1] IS NOT NULL
), by_file AS (
    SELECT path, product_line, column_name AS plant
    FROM lines JOIN promote_header USING (path, sheet, row_position) WHERE column_no > 0
), by_centre AS (
    SELECT path, product_line, plant FROM lines JOIN allowed_plants USING (product_line)
)
SELECT *, 'file' AS allowed_by FROM (FROM by_file EXCEPT FROM by_centre)
UNION ALL
SELECT *, 'central' FROM (FROM by_centre EXCEPT FROM by_file)
