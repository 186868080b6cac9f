SELECT id AS check_id, checks.peer, checks.task, parent_task, completed_on AS parent_completed
FROM checks
JOIN tasks ON title = checks.task
LEFT JOIN (${completions}) AS done ON done.peer = checks.peer AND done.task = parent_task
WHERE parent_task IS NOT NULL AND (completed_on <= date) IS NOT TRUE
