WITH leavers AS (
    SELECT peer FROM (SELECT peer, date FROM checks UNION ALL SELECT peer, date FROM time_tracking)
    WHERE peer IN (SELECT nickname FROM peers) AND peer <> 'erased_peer'
    GROUP BY peer HAVING max(date) < DATE '2024-01-01'
), own_checks AS (
    SELECT id FROM checks WHERE peer IN (FROM leavers)
)
SELECT 'peers' AS table_name, peer AS key_value, 'deleted' AS change FROM leavers
UNION ALL SELECT 'peers', 'erased_peer', 'added' WHERE 'erased_peer' NOT IN (SELECT nickname FROM peers)
UNION ALL SELECT 'checks', id::VARCHAR, 'deleted' FROM own_checks
UNION ALL SELECT 'p2p', id::VARCHAR, if(check_id IN (FROM own_checks), 'deleted', 'renamed')
    FROM p2p WHERE check_id IN (FROM own_checks) OR checking_peer IN (FROM leavers)
UNION ALL SELECT 'verter', id::VARCHAR, 'deleted' FROM verter WHERE check_id IN (FROM own_checks)
UNION ALL SELECT 'xp', id::VARCHAR, 'deleted' FROM xp WHERE check_id IN (FROM own_checks)
UNION ALL SELECT 'time_tracking', id::VARCHAR, 'deleted' FROM time_tracking WHERE peer IN (FROM leavers)
UNION ALL SELECT 'friends', id::VARCHAR, 'deleted'
    FROM friends WHERE peer_1 IN (FROM leavers) OR peer_2 IN (FROM leavers)
UNION ALL SELECT 'recommendations', id::VARCHAR, 'deleted'
    FROM recommendations WHERE peer IN (FROM leavers) OR recommended_peer IN (FROM leavers)
UNION ALL SELECT 'transferred_points', id::VARCHAR,
                 if(checking_peer IN (FROM leavers) AND checked_peer IN (FROM leavers), 'deleted', 'renamed')
    FROM transferred_points WHERE checking_peer IN (FROM leavers) OR checked_peer IN (FROM leavers)
