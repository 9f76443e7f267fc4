-- uses: first_prices, material_consensus
SELECT material, product_line, currency, amount,
       quantile_disc(amount, 0.5) OVER (PARTITION BY product_line, currency) AS median_amount,
       amount / median_amount AS ratio
FROM first_prices JOIN material_consensus USING (material)
WHERE amount > 0 AND isfinite(amount) AND currency IS NOT NULL AND product_line IS NOT NULL
QUALIFY ratio > 10 OR ratio < 0.1
