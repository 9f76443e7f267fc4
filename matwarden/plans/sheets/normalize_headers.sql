-- uses: grid_headers
SELECT sheet, raw_header, column_name, count(DISTINCT path) AS files,
       count(*) OVER (PARTITION BY sheet, column_name) AS spellings
FROM grid_headers
GROUP BY sheet, raw_header, column_name
