-- uses: checked_listings
SELECT material, plant, cross_status, chain_status, amount,
       list_contains(string_split(allowed_statuses, ','), chain_status::TEXT) AS is_status_accepted
FROM checked_listings
