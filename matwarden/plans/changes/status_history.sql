WITH turns AS (
    SELECT * FROM (SELECT DISTINCT * FROM status_changes)
    WINDOW edits AS (PARTITION BY material, plant ORDER BY changed_at, change_id)
    QUALIFY op = 'D' OR coalesce(lag(op) OVER edits, 'D') = 'D'
         OR product_line IS DISTINCT FROM lag(product_line) OVER edits
         OR cross_status IS DISTINCT FROM lag(cross_status) OVER edits
         OR plant_status IS DISTINCT FROM lag(plant_status) OVER edits
         OR chain_status IS DISTINCT FROM lag(chain_status) OVER edits
)
SELECT change_id, material, plant, product_line, cross_status, plant_status, chain_status,
       changed_at AS valid_from,
       lead(changed_at) OVER edits AS valid_to
FROM turns
WINDOW edits AS (PARTITION BY material, plant ORDER BY changed_at, change_id)
QUALIFY op <> 'D'
