SELECT material, row_id, description, if(isnan(amount), NULL, amount) AS amount,
       count(*) OVER records AS record_count,
       count(*) FILTER (prices.amount = 0) OVER records AS zero_records
FROM prices
WINDOW records AS (PARTITION BY material)
QUALIFY row_id = min(row_id) OVER records
