-- uses: status_audit
SELECT r.old_material, r.new_material,
       o.product_line AS old_product_line, o.cross_status AS old_cross_status,
       o.chain_status AS old_chain_status, o.description AS old_description,
       n.product_line AS new_product_line, n.cross_status AS new_cross_status,
       n.chain_status AS new_chain_status, n.description AS new_description,
       CASE WHEN o.chain_status IS NULL OR n.chain_status IS NULL THEN 'cancel replacement'
            WHEN o.chain_status IN (57, 78) THEN 'review old product status'
            WHEN n.chain_status IN (57, 75, 78) THEN 'review replacement'
            WHEN n.chain_status = 51 THEN 'OK' END AS action
FROM replacements r
LEFT JOIN status_audit o ON r.old_material IS NOT DISTINCT FROM o.material
LEFT JOIN status_audit n ON r.new_material IS NOT DISTINCT FROM n.material
