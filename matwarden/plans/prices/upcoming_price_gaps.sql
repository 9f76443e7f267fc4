-- uses: status_audit, effective_price_timeline
WITH sale_days AS (
    SELECT material, description, DATE '2025-01-01' + unnest(range(90))::INT AS day
    FROM (SELECT DISTINCT material, description FROM status_audit
          WHERE chain_status = 51 AND material IS NOT NULL)
)
SELECT d.material, description, count(*) AS unpriced_days
FROM sale_days d
ANTI JOIN effective_price_timeline p ON p.material = d.material AND amount > 0 AND isfinite(amount)
 AND day BETWEEN period_start AND coalesce(period_end, 'infinity'::DATE)
GROUP BY ALL
