WITH turns AS (
    SELECT *, if(op = 'D', NULL, coalesce(chain_status, 0)) AS status
    FROM (SELECT DISTINCT * FROM status_changes)
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY material, plant ORDER BY changed_at, change_id)
), moves AS (
    SELECT status AS from_status, lead(status) OVER edits AS to_status,
           epoch_us(lead(changed_at) OVER edits) - epoch_us(changed_at) AS duration
    FROM turns
    WINDOW edits AS (PARTITION BY material, plant ORDER BY changed_at, change_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(duration) / 86400e6 AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS from_share
FROM moves
WHERE from_status IS NOT NULL AND to_status IS NOT NULL
GROUP BY from_status, to_status
