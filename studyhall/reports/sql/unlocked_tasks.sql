WITH done AS (${completions})
SELECT nickname AS peer, title AS task,
       (SELECT count(*) FROM checks WHERE checks.peer = nickname AND checks.task = title) AS attempts
FROM peers, tasks
WHERE NOT EXISTS (FROM done WHERE done.peer = nickname AND done.task = title)
  AND (parent_task IS NULL OR EXISTS (FROM done WHERE done.peer = nickname AND done.task = parent_task))
