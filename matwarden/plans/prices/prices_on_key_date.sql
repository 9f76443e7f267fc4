-- Each material's price record on 1 January 2025.
SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount)
FROM prices
WHERE DATE '2025-01-01' BETWEEN valid_from AND coalesce(valid_to, 'infinity'::DATE)
QUALIFY row_number() OVER (PARTITION BY material ORDER BY valid_from DESC, row_id) = 1
