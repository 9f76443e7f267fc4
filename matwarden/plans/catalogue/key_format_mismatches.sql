-- uses: catalogue_price_reconciliation
WITH spellings AS (
    SELECT *, ltrim(translate(regexp_replace(material, '[ \x{A0}\t\r\n]', '', 'g'),
                              'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                    '0') AS clean_key
    FROM catalogue_price_reconciliation
)
SELECT s.material, clean_key,
       first(p.material ORDER BY p.price_records DESC, p.material) AS price_material,
       count(*) AS candidates, s.listings
FROM spellings s JOIN spellings p USING (clean_key)
WHERE s.price_records = 0 AND p.price_records > 0 AND clean_key <> ''
GROUP BY s.material, clean_key, s.listings
