-- Listings and first prices with their rules and flags, before the audit leaves any out.
-- uses: first_prices, plant_rules, status_rules
WITH joined AS (
    SELECT coalesce(s.material, p.material) AS material, s.plant, s.product_line,
           coalesce(s.cross_status, 0) AS cross_status,
           coalesce(s.plant_status, 0) AS plant_status,
           coalesce(s.chain_status, 0) AS chain_status,
           p.description, p.amount, s AS listing, p.row_id AS price_row_id
    FROM statuses s FULL JOIN first_prices p ON s.material IS NOT DISTINCT FROM p.material
), ruled AS (
    SELECT j.*, coalesce(c.codes, []) AS codes, coalesce(r.plants, []) AS plants
    FROM joined j
    LEFT JOIN status_rules c ON j.cross_status = c.cross_status
    LEFT JOIN plant_rules r ON j.product_line IS NOT DISTINCT FROM r.product_line
), flagged AS (
    SELECT * EXCLUDE (codes, plants),
           coalesce(array_to_string(codes, ','), '') AS allowed_statuses,
           coalesce(array_to_string(plants, ','), '') AS allowed_plants,
           plant_status = chain_status AS is_local_status_equal,
           cross_status = chain_status AS is_cross_status_equal,
           if(amount = 0, chain_status IN (75, 78), list_contains(codes, chain_status))
               AS is_status_accepted,
           coalesce(list_contains(plants, plant), false) AS is_plant_correct,
           if(amount = 0, chain_status IN (57, 78), list_contains(codes, chain_status))
               AS accepted_basic,
           coalesce(amount = 0, false) AND len(codes) + len(plants) = 0 AS is_unruled_zero
    FROM ruled
)
SELECT *, bool_or(is_plant_correct) OVER (PARTITION BY material) AS has_correct_plant,
       if(has_correct_plant, is_plant_correct, amount IS NOT NULL) AS in_basic,
       in_basic AND NOT is_unruled_zero AS in_full
FROM flagged
