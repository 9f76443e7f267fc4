WITH chosen AS (
    SELECT c.change_id, c.material, c.plant, c.changed_at,
           coalesce(c.chain_status, 0) AS chain_status,
           arg_min(p.row_id, (c.changed_at::DATE - p.valid_from, p.row_id)) AS price_row_id
    FROM status_changes c
    LEFT JOIN prices p ON p.material = c.material
     AND c.changed_at::DATE BETWEEN p.valid_from AND coalesce(p.valid_to, 'infinity'::DATE)
    WHERE c.op <> 'D'
    GROUP BY 1, 2, 3, 4, 5
)
SELECT chosen.*, if(isnan(p.amount), NULL, p.amount) AS amount, p.currency,
       coalesce(p.amount = 0, false) AND chain_status NOT IN (75, 78) AS is_unblocked_at_zero
FROM chosen LEFT JOIN prices p ON p.row_id = price_row_id
