-- The chain statuses that each row of the status matrix allows, in column order.
SELECT cross_status,
       [name[2:]::BIGINT FOR name IN json_keys(cells)
        IF regexp_full_match(name, 's[0-9]+') AND (cells ->> name) IS NOT NULL] AS codes
FROM (SELECT cross_status, to_json(m) AS cells FROM status_matrix m)
WHERE cross_status IS NOT NULL
