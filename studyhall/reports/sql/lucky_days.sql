SELECT date AS day, count(*) AS amount
FROM checks
JOIN tasks ON title = task
JOIN p2p ON p2p.check_id = checks.id AND state = 'Success'
JOIN xp ON xp.check_id = checks.id AND 5 * xp_amount::BIGINT >= 4 * max_xp::BIGINT
GROUP BY date
HAVING amount >= 2
