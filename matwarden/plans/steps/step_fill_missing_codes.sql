-- uses: step_join_prices
SELECT * REPLACE (coalesce(cross_status, 0) AS cross_status,
                  coalesce(plant_status, 0) AS plant_status,
                  coalesce(chain_status, 0) AS chain_status)
FROM step_join_prices
