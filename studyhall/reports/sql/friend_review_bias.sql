SELECT task,
       CASE WHEN decided_by = checks.peer THEN 'self' WHEN friend IS NOT NULL THEN 'friend'
            ELSE 'other' END AS relation,
       count(*) AS reviews, count(*) FILTER (verdict = 'Success') AS successes, successes / reviews AS success_rate
FROM (${first_events})
JOIN checks ON id = check_id
LEFT JOIN (${friendships}) AS links ON links.peer = checks.peer AND friend = decided_by
GROUP BY task, relation
