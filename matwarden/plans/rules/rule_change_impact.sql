-- uses: audit_verdicts, plant_draft_verdicts, status_draft_verdicts, both_drafts_verdicts
SELECT scenario, kind, material, old_material, new_material,
       coalesce(max(verdict) FILTER (NOT is_draft), 'absent') AS verdict_before,
       coalesce(max(verdict) FILTER (is_draft), 'absent') AS verdict_after
FROM (SELECT unnest(['plant', 'status', 'both']) AS scenario, *, false AS is_draft
      FROM audit_verdicts
      UNION ALL SELECT *, true FROM plant_draft_verdicts
      UNION ALL SELECT *, true FROM status_draft_verdicts
      UNION ALL SELECT *, true FROM both_drafts_verdicts)
GROUP BY scenario, kind, material, old_material, new_material
HAVING verdict_before <> verdict_after
