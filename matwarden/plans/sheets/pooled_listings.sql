-- uses: load_status_sheets
SELECT * FROM load_status_sheets WHERE reject_reason IS NULL
