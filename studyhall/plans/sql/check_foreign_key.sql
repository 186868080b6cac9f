WITH delivered AS (${readable_cells}), known(parent, value) AS (
    FROM (${stored_keys}) UNION ALL SELECT table_name, value FROM delivered WHERE position = 1
)
SELECT line_id, table_name, column_name, value AS missing_key
FROM delivered ANTI JOIN known USING (parent, value)
WHERE parent IS NOT NULL AND value IS NOT NULL
