-- uses: checked_listings
SELECT material, plant, product_line, cross_status, chain_status, accepted_basic,
       if(in_full, is_status_accepted, NULL) AS accepted_full,
       if(in_full, 'flag_differs', 'only_basic') AS difference
FROM checked_listings
WHERE in_basic AND (NOT in_full OR accepted_basic <> is_status_accepted)
