SELECT peer, task, min(date) AS completed_on FROM checks WHERE id IN (SELECT check_id FROM xp) GROUP BY ALL
