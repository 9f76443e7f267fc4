-- uses: checked_listings
SELECT material, plant, product_line, amount, is_plant_correct FROM checked_listings
