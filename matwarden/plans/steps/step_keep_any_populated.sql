-- uses: status_audit
SELECT * FROM status_audit
