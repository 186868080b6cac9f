WITH RECURSIVE offers AS (
    SELECT row_id, table_name, peers.nickname AS key, peers.birthday IS NULL AS lacks
        FROM unchecked_rows WHERE table_name = 'peers'
    UNION ALL BY NAME SELECT row_id, table_name, tasks.title AS key, tasks.max_xp IS NULL AS lacks, tasks.*
        FROM unchecked_rows WHERE table_name = 'tasks'
    UNION ALL BY NAME SELECT *, id::VARCHAR AS key, [peer] AS names, peer || task || date IS NULL AS lacks
        FROM (SELECT row_id, table_name, checks.* FROM unchecked_rows WHERE table_name = 'checks')
    UNION ALL BY NAME SELECT *, id::VARCHAR AS key, [checking_peer] AS names,
                             checking_peer || check_id || state || time IS NULL AS lacks
        FROM (SELECT row_id, table_name, p2p.* FROM unchecked_rows WHERE table_name = 'p2p')
    UNION ALL BY NAME SELECT *, id::VARCHAR AS key, state || check_id || time IS NULL AS lacks
        FROM (SELECT row_id, table_name, verter.* FROM unchecked_rows WHERE table_name = 'verter')
    UNION ALL BY NAME SELECT *, id::VARCHAR AS key, [checking_peer, checked_peer] AS names,
                             checking_peer || checked_peer || points_amount IS NULL AS lacks
        FROM (SELECT row_id, table_name, transferred_points.* FROM unchecked_rows)
        WHERE table_name = 'transferred_points'
    UNION ALL BY NAME SELECT *, id::VARCHAR AS key, [peer_1, peer_2] AS names, peer_1 || peer_2 IS NULL AS lacks
        FROM (SELECT row_id, table_name, friends.* FROM unchecked_rows WHERE table_name = 'friends')
    UNION ALL BY NAME SELECT *, id::VARCHAR AS key, [peer, recommended_peer] AS names,
                             peer || recommended_peer IS NULL AS lacks
        FROM (SELECT row_id, table_name, recommendations.* FROM unchecked_rows WHERE table_name = 'recommendations')
    UNION ALL BY NAME SELECT *, id::VARCHAR AS key, check_id IS NULL OR xp_amount IS NULL AS lacks
        FROM (SELECT row_id, table_name, xp.* FROM unchecked_rows WHERE table_name = 'xp')
    UNION ALL BY NAME SELECT row_id, table_name, id::VARCHAR AS key, [peer] AS names, state AS direction,
                             peer || date || time || state IS NULL AS lacks
        FROM (SELECT row_id, table_name, time_tracking.* FROM unchecked_rows WHERE table_name = 'time_tracking')
), screened AS (
    SELECT *, (table_name, key) IN (SELECT (table_name, value) FROM (${stored_keys})) AS is_taken,
           CASE WHEN key IS NULL OR lacks THEN 'missing_value'
                WHEN state NOT IN ('Start', 'Success', 'Failure') OR direction NOT IN (1, 2) THEN 'bad_state'
           END AS fault
    FROM offers
), peer_rows AS (
    SELECT *, ${insert_outcome} AS outcome FROM (SELECT *, true AS has_parents FROM screened WHERE table_name = 'peers')
), strangers AS (
    SELECT row_id FROM (SELECT row_id, unnest(names) AS name FROM screened)
    WHERE name NOT IN (SELECT nickname FROM peers UNION ALL SELECT key FROM peer_rows WHERE outcome = 'inserted')
), task_turns AS (
    SELECT 0::BIGINT AS turn, NULL::BIGINT AS row_id, '' AS outcome, coalesce(list(title), []) AS titles FROM tasks
    UNION ALL
    SELECT next.turn, next.row_id,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN list_contains(titles, key) THEN 'duplicate_key'
                WHEN parent_task <> key AND NOT list_contains(titles, parent_task) THEN 'missing_parent'
                ELSE 'inserted' END AS verdict,
           if(verdict = 'inserted', list_append(titles, key), titles)
    FROM task_turns
    JOIN (SELECT *, row_number() OVER (ORDER BY row_id) AS turn FROM screened WHERE table_name = 'tasks') AS next
        ON next.turn = task_turns.turn + 1
), task_rows AS (
    SELECT screened.*, outcome FROM screened JOIN task_turns USING (row_id)
), all_tasks AS (
    SELECT title, max_xp FROM tasks UNION ALL SELECT title, max_xp FROM task_rows WHERE outcome = 'inserted'
), check_rows AS (
    SELECT *, ${insert_outcome} AS outcome
    FROM (
        SELECT *, row_id NOT IN (FROM strangers) AND task IN (SELECT title FROM all_tasks) AS has_parents
        FROM screened WHERE table_name = 'checks'
    )
), all_checks AS (
    SELECT id, peer, task FROM checks UNION ALL SELECT id, peer, task FROM check_rows WHERE outcome = 'inserted'
), children AS (
    SELECT *, row_id NOT IN (FROM strangers) AND (check_id IS NULL OR check_id IN (SELECT id FROM all_checks))
                  AS has_parents
    FROM screened WHERE table_name NOT IN ('peers', 'tasks', 'checks')
), other_rows AS (
    SELECT *, ${insert_outcome} AS outcome FROM children WHERE table_name <> 'xp'
), all_events AS (
    SELECT 'p2p' AS table_name, check_id, state FROM p2p
    UNION ALL SELECT 'verter', check_id, state FROM verter
    UNION ALL SELECT table_name, check_id, state FROM other_rows WHERE outcome = 'inserted'
), award_rows AS (
    SELECT *, ${insert_outcome} AS outcome
    FROM (
        WITH checks AS (FROM all_checks), tasks AS (FROM all_tasks),
             p2p AS (FROM all_events WHERE table_name = 'p2p'), verter AS (FROM all_events WHERE table_name = 'verter')
        SELECT * REPLACE (coalesce(fault, nullif(${broken_award_rule}, 'unknown_check')) AS fault)
        FROM children AS offer WHERE table_name = 'xp'
    )
), events AS (
    SELECT row_id, checking_peer, all_checks.peer AS checked_peer, state
    FROM other_rows JOIN all_checks ON all_checks.id = check_id
    WHERE table_name = 'p2p' AND outcome = 'inserted'
), opening AS (
    SELECT checking_peer, checked_peer, count(*) AS entries, sum(points_amount) AS points
    FROM (
        SELECT checking_peer, checked_peer, points_amount FROM transferred_points
        UNION ALL SELECT checking_peer, checked_peer, points_amount
            FROM other_rows WHERE table_name = 'transferred_points' AND outcome = 'inserted'
    )
    GROUP BY ALL
), balances AS (
    SELECT row_id, coalesce(points, (first_value(state) OVER so_far <> 'Start')::INTEGER)
                   + coalesce(entries, 1) * count(*) FILTER (state = 'Start') OVER so_far AS pair_points
    FROM events LEFT JOIN opening USING (checking_peer, checked_peer)
    WINDOW so_far AS (PARTITION BY checking_peer, checked_peer ORDER BY row_id)
)
SELECT row_id, table_name, outcome, pair_points::BIGINT AS pair_points
FROM (
    FROM peer_rows UNION ALL BY NAME FROM task_rows UNION ALL BY NAME FROM check_rows
    UNION ALL BY NAME FROM other_rows UNION ALL BY NAME FROM award_rows
)
LEFT JOIN balances USING (row_id)
