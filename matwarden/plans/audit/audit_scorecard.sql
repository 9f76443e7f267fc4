-- uses: status_audit
SELECT ['line_plant', 'line', 'plant', 'total'][grouping(product_line, plant) + 1] AS grain,
       product_line, plant, count(*) AS audit_rows, count(DISTINCT material) AS materials,
       count(*) FILTER (NOT is_local_status_equal) AS local_failures,
       count(*) FILTER (NOT is_cross_status_equal) AS cross_failures,
       count(*) FILTER (NOT is_status_accepted) AS status_failures,
       count(*) FILTER (NOT is_plant_correct) AS plant_failures,
       count(*) FILTER (is_local_status_equal AND is_cross_status_equal AND is_status_accepted
                        AND is_plant_correct) / count(*) AS pass_rate
FROM status_audit
GROUP BY CUBE (product_line, plant)
HAVING count(*) > 0
