-- Each material's first price record; all null materials count as one.
SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount)
FROM prices
QUALIFY row_number() OVER (PARTITION BY material ORDER BY row_id) = 1
