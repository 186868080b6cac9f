WITH steps AS (
    SELECT task AS goal, ancestor AS step, distance, max_xp
    FROM (SELECT task, ancestor, distance FROM (${task_prerequisite_closure})
          UNION ALL SELECT title, title, 0 FROM tasks)
    JOIN tasks ON title = ancestor
    WHERE task IN (SELECT task FROM (${task_depth}))
      AND task NOT IN (SELECT parent_task FROM tasks WHERE parent_task IS NOT NULL)
), standing AS (
    SELECT nickname, steps.*,
           NOT EXISTS (FROM (${completions}) WHERE peer = nickname AND task = step) AS is_left
    FROM peers, steps
)
SELECT nickname AS peer, goal, count(*) FILTER (is_left) AS tasks_left,
       coalesce(sum(max_xp) FILTER (is_left), 0)::BIGINT AS xp_left,
       arg_max(step, distance) FILTER (is_left) AS next_task
FROM standing
GROUP BY nickname, goal
