WITH calls AS (
    SELECT DISTINCT seq, called_at, peer, checking_peer, task, state, time,
           coalesce(
               peer IN (SELECT nickname FROM peers) AND checking_peer IN (SELECT nickname FROM peers)
               AND task IN (SELECT title FROM tasks) AND state IN ('Start', 'Success', 'Failure')
               AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false
           ) AS valid
    FROM write_calls WHERE kind = 'review'
), all_checks AS (
    SELECT id, peer, task, date, NULL AS opened FROM checks
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM checks) + row_number() OVER (ORDER BY seq),
           peer, task, called_at::DATE, seq
    FROM calls WHERE valid AND state = 'Start'
), attached AS (
    SELECT seq, max(id) AS check_id, arg_max(date, id) AS date,
           (SELECT coalesce(max(id), 0) FROM p2p) + row_number() OVER (ORDER BY seq) AS event_id
    FROM calls JOIN all_checks USING (peer, task)
    WHERE valid AND coalesce(opened <= seq, true)
    GROUP BY seq
)
SELECT *, CASE WHEN NOT valid THEN 'invalid' WHEN check_id IS NULL THEN 'no_check' ELSE 'accepted' END AS outcome
FROM calls LEFT JOIN attached USING (seq)
