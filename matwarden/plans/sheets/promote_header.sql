-- uses: grid_cells, grid_headers
SELECT path, sheet, row_no - header_row - 1 AS row_position, column_no, column_name, cell_value
FROM grid_cells JOIN grid_headers USING (path, sheet, column_no)
WHERE row_no > header_row
