SELECT line_id, table_name, value AS state_value
FROM (${readable_cells})
WHERE column_name = 'state'
  AND if(table_name = 'time_tracking', value NOT IN ('1', '2'), value NOT IN ('Start', 'Success', 'Failure'))
