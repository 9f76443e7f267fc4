SELECT material, plant, count(*) AS row_count,
       count(DISTINCT (product_line, coalesce(cross_status, 0), coalesce(plant_status, 0),
                       coalesce(chain_status, 0))) AS versions,
       concat_ws(',',
                 if(count(DISTINCT [product_line]) > 1, 'product_line', NULL),
                 if(count(DISTINCT coalesce(cross_status, 0)) > 1, 'cross_status', NULL),
                 if(count(DISTINCT coalesce(plant_status, 0)) > 1, 'plant_status', NULL),
                 if(count(DISTINCT coalesce(chain_status, 0)) > 1, 'chain_status', NULL))
           AS differing_columns
FROM statuses
WHERE material IS NOT NULL AND plant IS NOT NULL
GROUP BY material, plant
HAVING count(*) > 1
