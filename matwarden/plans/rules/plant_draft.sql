FROM revised_plant_matrix
