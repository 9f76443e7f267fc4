-- uses: top_audit_materials
SELECT * FROM top_audit_materials
