SELECT 'peers' AS table_name, nickname AS value FROM peers
UNION ALL SELECT 'tasks', title FROM tasks
UNION ALL SELECT 'checks', id::VARCHAR FROM checks
UNION ALL SELECT 'p2p', id::VARCHAR FROM p2p
UNION ALL SELECT 'verter', id::VARCHAR FROM verter
UNION ALL SELECT 'transferred_points', id::VARCHAR FROM transferred_points
UNION ALL SELECT 'friends', id::VARCHAR FROM friends
UNION ALL SELECT 'recommendations', id::VARCHAR FROM recommendations
UNION ALL SELECT 'xp', id::VARCHAR FROM xp
UNION ALL SELECT 'time_tracking', id::VARCHAR FROM time_tracking
