-- uses: step_fill_missing_codes
SELECT material, plant, cross_status, chain_status,
       cross_status = chain_status AS is_cross_status_equal
FROM step_fill_missing_codes
