-- uses: replacement_audit
SELECT old_material, new_material, old_chain_status, new_chain_status, action
FROM replacement_audit
