-- uses: step_fill_missing_codes
SELECT material, plant, plant_status, chain_status,
       plant_status = chain_status AS is_local_status_equal
FROM step_fill_missing_codes
