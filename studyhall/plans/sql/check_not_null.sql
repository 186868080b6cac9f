SELECT line_id, table_name, column_name
FROM (${readable_cells})
WHERE value IS NULL AND column_name <> 'parent_task'
