FROM revised_status_matrix
