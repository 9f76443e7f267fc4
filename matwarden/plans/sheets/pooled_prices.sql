-- uses: load_price_sheets
SELECT row_number() OVER (ORDER BY path, row_no) AS row_id, material, description, amount
FROM load_price_sheets
WHERE reject_reason IS NULL
