-- uses: change_log
SELECT changed_at::DATE AS change_date, product_line,
       count(*) FILTER (NOT is_late) AS changes,
       count(*) FILTER (NOT is_late AND violates) AS violations,
       count(*) FILTER (is_late) AS late_changes
FROM (SELECT *, received_at > changed_at + INTERVAL 168 HOUR AS is_late FROM change_log)
GROUP BY 1, 2
