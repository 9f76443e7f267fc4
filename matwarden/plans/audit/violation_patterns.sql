-- uses: status_audit
WITH patterns AS (
    SELECT product_line, plant, cross_status, chain_status, count(*) AS audit_rows,
           count(*) FILTER (NOT is_status_accepted) AS failing_rows,
           bit_count(grouping(product_line, plant, cross_status, chain_status)) AS open_columns
    FROM status_audit
    GROUP BY CUBE (product_line, plant, cross_status, chain_status)
)
SELECT * EXCLUDE (open_columns), failing_rows / audit_rows AS failure_rate,
       failure_rate / (SELECT failing_rows / audit_rows FROM patterns WHERE open_columns = 4)
           AS lift
FROM patterns
WHERE open_columns BETWEEN 1 AND 3
  AND open_columns = (product_line IS NULL)::INT + (plant IS NULL)::INT
                   + (cross_status IS NULL)::INT + (chain_status IS NULL)::INT
  AND failing_rows >= 1
  AND 2 * failing_rows >= audit_rows
  AND 200 * failing_rows >= (SELECT failing_rows FROM patterns WHERE open_columns = 4)
