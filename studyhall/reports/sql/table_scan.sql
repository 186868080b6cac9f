WITH counts AS (
    SELECT 'peers' AS table_name, ${column_counts} FROM peers
    UNION ALL BY NAME SELECT 'tasks' AS table_name, ${column_counts} FROM tasks
    UNION ALL BY NAME SELECT 'checks' AS table_name, ${column_counts} FROM checks
    UNION ALL BY NAME SELECT 'p2p' AS table_name, ${column_counts} FROM p2p
    UNION ALL BY NAME SELECT 'verter' AS table_name, ${column_counts} FROM verter
    UNION ALL BY NAME SELECT 'transferred_points' AS table_name, ${column_counts} FROM transferred_points
    UNION ALL BY NAME SELECT 'friends' AS table_name, ${column_counts} FROM friends
    UNION ALL BY NAME SELECT 'recommendations' AS table_name, ${column_counts} FROM recommendations
    UNION ALL BY NAME SELECT 'xp' AS table_name, ${column_counts} FROM xp
    UNION ALL BY NAME SELECT 'time_tracking' AS table_name, ${column_counts} FROM time_tracking
)
SELECT table_name, column_name, n[1] AS row_count, n[1] - n[2] AS null_count, n[3] AS distinct_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE n)
