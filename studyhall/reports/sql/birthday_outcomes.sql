SELECT 100 * count(DISTINCT peer) FILTER (state = 'Success') // (SELECT count(*) FROM peers) AS successful_checks,
       100 * count(DISTINCT peer) FILTER (state = 'Failure') // (SELECT count(*) FROM peers) AS unsuccessful_checks
FROM p2p
JOIN checks ON checks.id = check_id
JOIN peers ON nickname = peer AND strftime(birthday, '%m-%d') = strftime(date, '%m-%d')
HAVING count(*) > 0
