WITH periods AS (
    SELECT row_id, material, valid_from, valid_to,
           max(valid_to) OVER earlier AS latest_end,
           bool_or(valid_to IS NULL) OVER earlier AS follows_endless
    FROM prices
    WHERE material IS NOT NULL AND valid_from <= coalesce(valid_to, valid_from)
    WINDOW earlier AS (PARTITION BY material ORDER BY valid_from, row_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_id, material, valid_from, valid_to,
       CASE WHEN follows_endless OR latest_end >= valid_from THEN 'overlap'
            WHEN latest_end + 1 < valid_from THEN 'gap' END AS fault,
       if(fault = 'gap', valid_from - latest_end - 1, NULL)::INT AS gap_days
FROM periods
WHERE fault IS NOT NULL
UNION ALL
SELECT row_id, material, valid_from, valid_to, if(valid_from IS NULL, 'no_start', 'inverted'), NULL
FROM prices
WHERE material IS NOT NULL AND (valid_from IS NULL OR valid_to < valid_from)
