WITH best AS (
    SELECT peer, task, max(xp_amount) AS amount FROM checks JOIN xp ON check_id = checks.id GROUP BY ALL
), totals AS (
    SELECT nickname AS peer, count(task) AS tasks_completed, coalesce(sum(amount), 0)::BIGINT AS xp
    FROM peers LEFT JOIN best ON best.peer = nickname
    GROUP BY nickname
)
SELECT *, rank() OVER (ORDER BY xp DESC) AS place FROM totals
