-- uses: step_fill_missing_codes, status_rules
SELECT f.*, if(len(codes) = 0, '', array_to_string(codes, ',')) AS allowed_statuses
FROM step_fill_missing_codes f LEFT JOIN status_rules USING (cross_status)
