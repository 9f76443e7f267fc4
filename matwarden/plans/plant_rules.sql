-- The plants that each marked row of the plant matrix allows, in column order.
SELECT product_line,
       [name FOR name IN json_keys(cells)
        IF name <> 'product_line' AND (cells ->> name) IS NOT NULL] AS plants
FROM (SELECT product_line, to_json(m) AS cells FROM plant_matrix m)
WHERE len(plants) > 0
