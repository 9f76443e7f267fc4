SELECT * FROM status_changes
WINDOW newest_first AS (PARTITION BY material, plant ORDER BY changed_at DESC, change_id DESC)
QUALIFY row_number() OVER newest_first = 1
