-- uses: allowed_plants
WITH pairs AS (
    SELECT product_line, plant, count(DISTINCT material) AS materials,
           bool_or(is_mark) AS marked, bool_or(NOT is_mark) AS used
    FROM (SELECT product_line, plant, material, false AS is_mark FROM statuses
          UNION ALL
          SELECT product_line, plant, NULL, true FROM allowed_plants)
    GROUP BY ALL
), line_sizes AS (
    SELECT product_line, count(DISTINCT material) AS total FROM statuses GROUP BY ALL
)
SELECT p.product_line, plant, materials,
       CASE WHEN marked THEN if(used, 'allowed', 'unused')
            WHEN bool_or(marked) OVER (PARTITION BY p.product_line) THEN 'not_allowed'
            ELSE 'no_rule' END AS verdict,
       materials / nullif(total, 0) AS line_share
FROM pairs p LEFT JOIN line_sizes l ON p.product_line IS NOT DISTINCT FROM l.product_line
