SELECT check_id, if(started_by IS NULL, 'no_start', 'finished') AS status,
       coalesce(started_by, decided_by) AS checking_peer, verdict, seconds
FROM (${reports/first_events})
UNION ALL
SELECT check_id, 'open', first(checking_peer ORDER BY id), NULL, NULL
FROM p2p GROUP BY check_id HAVING bool_and(state = 'Start')
