WITH calls AS (
    SELECT DISTINCT seq, peer, task,
           coalesce(
               peer IS NOT NULL AND task IS NOT NULL AND state IN ('Start', 'Success', 'Failure')
               AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false
           ) AS valid
    FROM write_calls WHERE kind = 'autocheck'
), attached AS (
    SELECT seq, max(id) AS check_id,
           (SELECT coalesce(max(id), 0) FROM verter) + row_number() OVER (ORDER BY seq) AS event_id
    FROM calls JOIN checks USING (peer, task)
    WHERE valid AND id IN (SELECT check_id FROM p2p WHERE state = 'Success')
    GROUP BY seq
)
SELECT seq,
       CASE WHEN NOT valid THEN 'invalid' WHEN check_id IS NULL THEN 'no_passed_review'
            ELSE 'accepted' END AS outcome,
       event_id, check_id
FROM calls LEFT JOIN attached USING (seq)
