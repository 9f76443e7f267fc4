-- uses: preferred_rules AS complete_rules, rule_distances
SELECT old_material, r.new_material AS next_material, d.new_material AS final_material, d.hops,
       if(d.hops IS NULL, 'cycle', 'resolved') AS outcome
FROM complete_rules r
LEFT JOIN (FROM rule_distances
           WHERE new_material NOT IN (SELECT old_material FROM complete_rules)) d
    USING (old_material)
