-- uses: checked_listings
SELECT DISTINCT material FROM checked_listings WHERE has_correct_plant
