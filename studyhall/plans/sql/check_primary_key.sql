SELECT table_name, value AS key_value, count(*) AS records, bool_or(taken IS NOT NULL) AS in_store,
       min(line_id) AS first_line_id
FROM (${readable_cells})
LEFT JOIN (SELECT *, true AS taken FROM (${stored_keys})) USING (table_name, value)
WHERE position = 1 AND value IS NOT NULL
GROUP BY table_name, value
HAVING records > 1 OR in_store
