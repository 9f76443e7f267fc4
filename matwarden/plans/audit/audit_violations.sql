-- uses: status_audit
SELECT material, plant, product_line, 'is_local_status_equal' AS check_name,
       plant_status::TEXT AS found_value, chain_status::TEXT AS expected_value
FROM status_audit WHERE NOT is_local_status_equal
UNION ALL
SELECT material, plant, product_line, 'is_cross_status_equal', chain_status::TEXT,
       cross_status::TEXT
FROM status_audit WHERE NOT is_cross_status_equal
UNION ALL
SELECT material, plant, product_line, 'is_status_accepted', chain_status::TEXT,
       if(amount = 0, '75,78', allowed_statuses)
FROM status_audit WHERE NOT is_status_accepted
UNION ALL
SELECT material, plant, product_line, 'is_plant_correct', plant, allowed_plants
FROM status_audit WHERE NOT is_plant_correct
