-- uses: matrix_to_lists
SELECT path, rule_key AS product_line, allowed AS allowed_plants
FROM matrix_to_lists
WHERE sheet = 'PL_Plant'
