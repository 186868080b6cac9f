SELECT peer, date AS day
FROM checks
JOIN (FROM p2p WHERE state = 'Success') AS review ON review.check_id = checks.id
JOIN (FROM verter WHERE state = 'Success') AS test ON test.check_id = checks.id
WHERE task = (SELECT max(title) FROM tasks JOIN (${title_blocks}) ON task = title WHERE block = 'C')
