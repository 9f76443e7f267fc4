-- uses: status_audit, refresh_status_audit
WITH runs AS (
    SELECT material, is_later,
           count(*) FILTER (NOT (is_local_status_equal AND is_cross_status_equal
                                 AND is_status_accepted AND is_plant_correct)) AS failing,
           if(failing > 0, 'fail', 'pass') AS state
    FROM (SELECT *, false AS is_later FROM status_audit
          UNION ALL
          SELECT *, true FROM refresh_status_audit)
    WHERE material IS NOT NULL
    GROUP BY material, is_later
)
SELECT material, coalesce(b.state, 'absent') AS state_before,
       coalesce(a.state, 'absent') AS state_after,
       coalesce(b.failing, 0) AS failing_before, coalesce(a.failing, 0) AS failing_after
FROM (FROM runs WHERE NOT is_later) b FULL JOIN (FROM runs WHERE is_later) a USING (material)
WHERE state_before <> state_after
