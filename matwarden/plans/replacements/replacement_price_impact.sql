-- uses: complete_rules, first_prices
SELECT old_material, new_material, o.amount AS old_amount, o.currency AS old_currency,
       n.amount AS new_amount, n.currency AS new_currency,
       CASE WHEN (o.amount > 0 AND n.amount > 0 AND isfinite(o.amount) AND isfinite(n.amount))
                 IS NOT TRUE THEN 'unpriced'
            WHEN (o.currency = n.currency) IS NOT TRUE THEN 'other_currency'
            WHEN n.amount > o.amount THEN 'dearer'
            WHEN n.amount < o.amount THEN 'cheaper'
            ELSE 'same' END AS verdict,
       if(verdict IN ('dearer', 'cheaper', 'same'), n.amount / o.amount, NULL) AS price_ratio
FROM complete_rules
LEFT JOIN first_prices o ON o.material = old_material
LEFT JOIN first_prices n ON n.material = new_material
