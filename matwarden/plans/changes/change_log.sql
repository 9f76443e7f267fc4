-- Each change once, numbered within its listing, and whether it leaves a forbidden status.
-- uses: allowed_statuses
SELECT c.*, row_number() OVER (PARTITION BY material, plant ORDER BY changed_at, change_id) AS step,
       op <> 'D' AND a.cross_status IS NULL AS violates
FROM (SELECT DISTINCT * FROM status_changes) c
LEFT JOIN allowed_statuses a
  ON a.cross_status = coalesce(c.cross_status, 0) AND a.chain_status = coalesce(c.chain_status, 0)
