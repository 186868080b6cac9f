coalesce(
    fault,
    CASE WHEN is_taken THEN 'duplicate_key'
         WHEN row_id > min(row_id) FILTER (fault IS NULL AND has_parents) OVER (PARTITION BY table_name, key)
             THEN 'duplicate_key'
         WHEN NOT has_parents THEN 'missing_parent'
         ELSE 'inserted' END
)
