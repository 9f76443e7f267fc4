-- uses: status_audit_basic
SELECT material, plant, product_line, cross_status, chain_status, description, amount,
       if(coalesce(amount, 0) = 0, 'inactive', 'active')
           || if(is_status_accepted, '_ok', '_wrong') AS quadrant
FROM status_audit_basic
WHERE is_plant_correct
