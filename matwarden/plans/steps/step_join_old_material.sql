-- uses: status_audit
SELECT old_material, new_material, product_line AS old_product_line,
       cross_status AS old_cross_status, chain_status AS old_chain_status,
       description AS old_description
FROM replacements LEFT JOIN status_audit ON old_material IS NOT DISTINCT FROM material
