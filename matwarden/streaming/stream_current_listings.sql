-- uses: last_changes
SELECT material, plant, change_id, changed_at, op = 'D' AS is_deleted,
       if(is_deleted, NULL, product_line) AS product_line,
       if(is_deleted, NULL, cross_status) AS cross_status,
       if(is_deleted, NULL, plant_status) AS plant_status,
       if(is_deleted, NULL, chain_status) AS chain_status
FROM last_changes
