-- uses: step_exclude_covered
SELECT * FROM step_exclude_covered WHERE amount IS NOT NULL
