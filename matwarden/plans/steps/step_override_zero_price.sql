-- uses: checked_listings
SELECT material, plant, cross_status, chain_status, amount, is_status_accepted
FROM checked_listings
