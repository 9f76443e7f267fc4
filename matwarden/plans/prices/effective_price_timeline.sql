-- The winner can change only on a record's first day or on the day after its last.
WITH days AS (
    SELECT material, valid_from AS day FROM prices
    UNION
    SELECT material, valid_to + 1 FROM prices
), winners AS (
    SELECT d.material, d.day, arg_min(p.row_id, (d.day - p.valid_from, p.row_id)) AS row_id
    FROM days d
    LEFT JOIN prices p ON p.material = d.material
     AND d.day BETWEEN p.valid_from AND coalesce(p.valid_to, 'infinity'::DATE)
    WHERE d.day IS NOT NULL
    GROUP BY d.material, d.day
), turns AS (
    SELECT * FROM winners
    QUALIFY row_id IS DISTINCT FROM lag(row_id) OVER (PARTITION BY material ORDER BY day)
), periods AS (
    SELECT material, day AS period_start,
           lead(day) OVER (PARTITION BY material ORDER BY day) - 1 AS period_end, row_id
    FROM turns
)
SELECT periods.*, if(isnan(amount), NULL, amount) AS amount, currency
FROM periods JOIN prices USING (row_id)
