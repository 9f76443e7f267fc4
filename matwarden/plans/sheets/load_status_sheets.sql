-- uses: promote_header, grid_headers
WITH sound AS (
    SELECT path FROM grid_headers
    WHERE sheet = 'Report' AND column_name IN ('Material', 'Plant', 'Product_line',
        'X-distr.chain_status', 'Plant-Sp.Matl_Status', 'Chain_Status')
    GROUP BY path HAVING count(*) = 6 AND count(DISTINCT column_name) = 6
), fields AS (
    SELECT path, row_position + 1 AS row_no, map(list(column_name), list(cell_value)) AS f
    FROM promote_header SEMI JOIN sound USING (path)
    WHERE sheet = 'Report' AND column_name IN ('Material', 'Plant', 'Product_line',
        'X-distr.chain_status', 'Plant-Sp.Matl_Status', 'Chain_Status')
    GROUP BY ALL
), judged AS (
    SELECT path, row_no, f,
           [coalesce(f[header], '0') FOR header IN
            ['X-distr.chain_status', 'Plant-Sp.Matl_Status', 'Chain_Status']] AS texts,
           [split_part(trim(text), '.', 1)::BIGINT FOR text IN texts
            IF regexp_full_match(text, ' *-?[0-9]{1,15}(\.[0-9]+)? *')] AS codes,
           CASE WHEN path NOT IN (FROM sound) THEN 'bad_header'
                WHEN len(codes) < 3 THEN 'bad_code' END AS reject_reason
    FROM sheet_rows LEFT JOIN fields USING (path, row_no)
    WHERE sheet = 'Report' AND row_no > 0
)
SELECT path, row_no, f['Material'] AS material, f['Plant'] AS plant,
       f['Product_line'] AS product_line, codes[1] AS cross_status, codes[2] AS plant_status,
       codes[3] AS chain_status, reject_reason
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT path, row_no, reject_reason FROM judged WHERE reject_reason IS NOT NULL
