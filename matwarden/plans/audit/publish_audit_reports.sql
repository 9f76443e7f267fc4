-- uses: status_audit, replacement_audit
SELECT 'Statuses' AS report,
       if(is_local_status_equal AND is_cross_status_equal AND is_status_accepted
          AND is_plant_correct, 'pass', 'fail') AS outcome,
       count(*) AS row_count
FROM status_audit GROUP BY 2
UNION ALL
SELECT 'Autoreplacement', coalesce(action, 'none'), count(*) FROM replacement_audit GROUP BY 2
