-- uses: grid_cells
SELECT path, sheet, column_no, cell_value AS raw_header,
       coalesce(array_to_string(regexp_extract_all(cell_value, '[^\t-\r\x{85}\pZ]+'), '_'), '')
           AS column_name
FROM grid_cells
WHERE row_no = header_row
