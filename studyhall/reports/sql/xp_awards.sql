SELECT peer, task, xp_amount AS xp
FROM checks JOIN xp ON check_id = checks.id
WHERE peer IN (SELECT nickname FROM peers)
