-- The fewest rules that lead from one material to another, for all pairs that rules connect.
-- uses: complete_rules
WITH RECURSIVE paths (old_material, new_material, hops) USING KEY (old_material, new_material) AS (
    SELECT old_material, new_material, 1 FROM complete_rules
    UNION ALL
    SELECT DISTINCT p.old_material, r.new_material, p.hops + 1
    FROM paths p
    JOIN complete_rules r ON r.old_material = p.new_material
    ANTI JOIN recurring.paths k
      ON k.old_material = p.old_material AND k.new_material = r.new_material
)
SELECT * FROM paths
