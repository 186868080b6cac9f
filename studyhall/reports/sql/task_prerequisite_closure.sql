WITH RECURSIVE walks(task, path) AS (
    SELECT title, [parent_task] FROM tasks WHERE parent_task IS NOT NULL
    UNION ALL
    SELECT task, list_append(path, parent_task)
    FROM walks JOIN tasks ON title = path[-1]
    WHERE parent_task IS NOT NULL AND NOT list_contains(path, parent_task)
)
SELECT task, path[-1] AS ancestor, len(path)::INT AS distance,
       bool_or(path[-1] = task) OVER (PARTITION BY task) AS on_loop
FROM walks
