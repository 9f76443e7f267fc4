-- uses: first_prices
WITH totals AS (
    SELECT material, count(*) AS record_count,
           arg_min(amount, row_id) FILTER (amount > 0 AND NOT isnan(amount)) AS first_positive
    FROM prices GROUP BY material
)
SELECT f.material, row_id, description, amount, currency, record_count,
       if(coalesce(amount, 0) = 0, first_positive, NULL) AS hidden_amount
FROM first_prices f JOIN totals t ON f.material IS NOT DISTINCT FROM t.material
