WITH lines AS (
    SELECT material, product_line FROM statuses WHERE product_line IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY material ORDER BY count(*) DESC, product_line) = 1
), codes AS (
    SELECT material, cross_status FROM statuses WHERE cross_status IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY material ORDER BY count(*) DESC, cross_status) = 1
)
SELECT material, l.product_line, c.cross_status, count(*) AS listings,
       count(DISTINCT plant) AS plants,
       count(*) FILTER (s.product_line <> l.product_line OR s.cross_status <> c.cross_status)
           AS dissenting_rows
FROM statuses s LEFT JOIN lines l USING (material) LEFT JOIN codes c USING (material)
WHERE material IS NOT NULL
GROUP BY 1, 2, 3
