WITH known AS (
    SELECT material FROM statuses WHERE material IS NOT NULL
    UNION
    SELECT material FROM prices WHERE material IS NOT NULL
), strays AS (
    SELECT material, count(*) AS rule_rows
    FROM (SELECT unnest(list_distinct([old_material, new_material])) AS material FROM replacements)
    ANTI JOIN known USING (material)
    GROUP BY material
), cuts AS (
    -- Each text without its i-th character; i = 0 leaves it whole.
    SELECT *, if(i = 0, material, left(material, i - 1) || material[i + 1:]) AS cut
    FROM (SELECT *, unnest(range(length(material) + 1)) AS i
          FROM (SELECT material, true AS is_known FROM known
                UNION ALL
                SELECT material, false FROM strays))
), pairs AS (
    SELECT DISTINCT u.material, k.material AS candidate
    FROM cuts u JOIN cuts k USING (cut)
    WHERE k.is_known AND NOT u.is_known AND (u.i = k.i OR u.i = 0 OR k.i = 0)
)
SELECT material, rule_rows, count(candidate) AS candidates, min(candidate) AS suggestion
FROM strays LEFT JOIN pairs USING (material)
GROUP BY ALL
