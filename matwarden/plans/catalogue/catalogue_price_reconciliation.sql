-- uses: first_price_per_material
SELECT coalesce(s.material, p.material) AS material,
       coalesce(s.n, 0) AS listings, coalesce(p.record_count, 0) AS price_records,
       CASE WHEN s.n IS NULL THEN 'price_only'
            WHEN p.row_id IS NULL THEN 'status_only'
            ELSE 'both' END AS presence,
       CASE WHEN p.row_id IS NULL THEN 'none'
            WHEN p.amount > 0 THEN 'positive'
            WHEN p.amount < 0 THEN 'negative'
            WHEN p.amount = 0 THEN 'zero'
            ELSE 'blank' END AS price_state
FROM (SELECT material, count(*) AS n FROM statuses GROUP BY material) s
FULL JOIN first_price_per_material p ON s.material IS NOT DISTINCT FROM p.material
