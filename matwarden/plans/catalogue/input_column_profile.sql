WITH profiled AS (
    SELECT 'statuses' AS table_name,
           unnest(['material', 'plant', 'product_line', 'cross_status', 'plant_status',
                   'chain_status']) AS column_name
    UNION ALL SELECT 'prices', unnest(['material', 'description'])
    UNION ALL SELECT 'replacements', unnest(['old_material', 'new_material'])
), records AS (
    SELECT 'statuses' AS table_name, to_json(s) AS cells FROM statuses s
    UNION ALL SELECT 'prices', to_json(p) FROM (SELECT material, description FROM prices) p
    UNION ALL SELECT 'replacements', to_json(r) FROM replacements r
), frequencies AS (
    SELECT table_name, column_name, cells ->> column_name AS value, count(cells) AS n
    FROM profiled LEFT JOIN records USING (table_name)
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
       count(value) AS distinct_count,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM frequencies
GROUP BY ALL
