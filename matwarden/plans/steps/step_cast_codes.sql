-- uses: load_status_sheets, promote_header
SELECT l.path, l.row_no,
       max(cell_value) FILTER (column_name = 'X-distr.chain_status') AS cross_status_cell,
       max(cell_value) FILTER (column_name = 'Plant-Sp.Matl_Status') AS plant_status_cell,
       max(cell_value) FILTER (column_name = 'Chain_Status') AS chain_status_cell,
       if(cross_status_cell IS NULL, NULL, max(l.cross_status)) AS cross_status,
       if(plant_status_cell IS NULL, NULL, max(l.plant_status)) AS plant_status,
       if(chain_status_cell IS NULL, NULL, max(l.chain_status)) AS chain_status,
       any_value(reject_reason) AS reject_reason
FROM load_status_sheets l
LEFT JOIN promote_header c
  ON c.path = l.path AND c.sheet = 'Report' AND c.row_position + 1 = l.row_no
 AND reject_reason IS NULL
GROUP BY l.path, l.row_no
