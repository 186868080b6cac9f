WITH firsts AS (
    FROM p2p QUALIFY row_number() OVER (PARTITION BY check_id, state = 'Start' ORDER BY id) = 1
)
SELECT check_id, opening.checking_peer AS started_by, opening.time AS start_time,
       closing.checking_peer AS decided_by, closing.state AS verdict,
       (closing.time - opening.time + 86400) % 86400 AS seconds
FROM (FROM firsts WHERE state <> 'Start') AS closing
LEFT JOIN (FROM firsts WHERE state = 'Start') AS opening USING (check_id)
