-- uses: allowed_statuses, status_rules
WITH used AS (
    SELECT coalesce(cross_status, 0) AS cross_status, coalesce(chain_status, 0) AS chain_status,
           count(*) AS n, count(DISTINCT material) AS m
    FROM statuses GROUP BY 1, 2
)
SELECT cross_status, chain_status, coalesce(n, 0) AS listings, coalesce(m, 0) AS materials,
       CASE WHEN marked THEN if(n IS NULL, 'unused', 'allowed')
            WHEN cross_status IN (SELECT cross_status FROM status_rules) THEN 'not_allowed'
            ELSE 'no_rule' END AS verdict,
       listings / sum(n) OVER (PARTITION BY cross_status) AS listing_share
FROM used
FULL JOIN (SELECT *, true AS marked FROM allowed_statuses) USING (cross_status, chain_status)
