-- uses: status_rules
SELECT DISTINCT cross_status, unnest(codes) AS chain_status FROM status_rules
