-- uses: promote_header, grid_headers
WITH sound AS (
    SELECT path FROM grid_headers
    WHERE sheet = 'ZP02'
      AND column_name IN ('Material_Number', 'Text_Material', 'Amount_(Currency)')
    GROUP BY path HAVING count(*) = 3 AND count(DISTINCT column_name) = 3
), fields AS (
    SELECT path, row_position + 1 AS row_no,
           max(cell_value) FILTER (column_name = 'Material_Number') AS material,
           max(cell_value) FILTER (column_name = 'Text_Material') AS description,
           max(cell_value) FILTER (column_name = 'Amount_(Currency)') AS amount
    FROM promote_header WHERE sheet = 'ZP02' GROUP BY ALL
), judged AS (
    SELECT path, row_no, material, description, amount,
           CASE WHEN path NOT IN (FROM sound) THEN 'bad_header'
                WHEN NOT regexp_full_match(amount, ' *-?[0-9]{1,15}(\.[0-9]+)? *') THEN 'bad_amount'
           END AS reject_reason
    FROM sheet_rows LEFT JOIN fields USING (path, row_no)
    WHERE sheet = 'ZP02' AND row_no > 0
)
SELECT * REPLACE (try_cast(amount AS DOUBLE) AS amount) FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT path, row_no, reject_reason FROM judged WHERE reject_reason IS NOT NULL
