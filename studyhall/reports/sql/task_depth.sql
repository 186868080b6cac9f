SELECT task, distance AS prev_count
FROM (SELECT task, ancestor, distance FROM (${task_prerequisite_closure}) UNION ALL SELECT title, title, 0 FROM tasks)
WHERE ancestor IN (SELECT title FROM tasks WHERE parent_task IS NULL)
