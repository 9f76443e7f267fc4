SELECT material, count(*) AS approx_records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM prices
WHERE material IS NOT NULL
GROUP BY material
QUALIFY 500 * approx_records >= total_records
