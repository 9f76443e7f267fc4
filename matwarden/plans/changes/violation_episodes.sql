-- uses: change_log
WITH episodes AS (
    SELECT material, plant, arg_min(change_id, step) AS change_id, min(changed_at) AS started_at,
           count(*) AS changes, max(step) AS last_step
    FROM (SELECT *, step - row_number() OVER (PARTITION BY material, plant ORDER BY step) AS island
          FROM change_log WHERE violates)
    GROUP BY material, plant, island
)
SELECT e.change_id, e.material, e.plant, started_at, n.changed_at AS ended_at, changes,
       CASE WHEN n.op IS NULL THEN 'open' WHEN n.op = 'D' THEN 'deleted' ELSE 'fixed' END AS ending
FROM episodes e
LEFT JOIN change_log n ON n.material = e.material AND n.plant = e.plant AND n.step = last_step + 1
