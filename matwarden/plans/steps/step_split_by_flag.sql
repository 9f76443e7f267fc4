-- uses: step_check_plant_allowed
SELECT * FROM step_check_plant_allowed WHERE NOT is_plant_correct
