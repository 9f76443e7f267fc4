-- uses: first_prices
SELECT material, row_id, description, amount FROM first_prices
