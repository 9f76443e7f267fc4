-- uses: status_audit
SELECT old_material, new_material, product_line AS new_product_line,
       cross_status AS new_cross_status, chain_status AS new_chain_status,
       description AS new_description
FROM replacements LEFT JOIN status_audit ON new_material IS NOT DISTINCT FROM material
