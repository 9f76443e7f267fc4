-- uses: change_log
SELECT change_id, material, plant, coalesce(cross_status, 0) AS cross_status,
       coalesce(chain_status, 0) AS chain_status, changed_at,
       changed_at + INTERVAL 168 HOUR AS due_at
FROM change_log v
WHERE violates AND due_at < (SELECT max(changed_at) FROM status_changes)
  AND NOT EXISTS (
    FROM change_log c
    WHERE c.material = v.material AND c.plant = v.plant AND NOT c.violates AND c.step > v.step
      AND c.changed_at <= v.changed_at + INTERVAL 168 HOUR)
