-- uses: status_audit_basic
SELECT row_number() OVER (ORDER BY count(*) DESC, material)::INT AS place,
       material, count(*) AS audit_rows
FROM status_audit_basic
WHERE material IS NOT NULL
GROUP BY material
QUALIFY place <= 20
