-- uses: rule_distances
SELECT there.old_material AS material, min(there.new_material) AS cycle_id, count(*) AS cycle_size
FROM rule_distances there
JOIN rule_distances back
  ON back.old_material = there.new_material AND back.new_material = there.old_material
GROUP BY 1
