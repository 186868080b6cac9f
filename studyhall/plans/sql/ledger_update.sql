WITH pairs AS (
    SELECT checking_peer, peer AS checked_peer, count(*) FILTER (state = 'Start') AS starts,
           min(p2p.id) AS first_id, first(state ORDER BY p2p.id) AS first_state
    FROM p2p JOIN checks ON checks.id = check_id
    GROUP BY ALL
)
SELECT id, checking_peer, checked_peer, points_amount + coalesce(starts, 0) AS points_amount
FROM transferred_points LEFT JOIN pairs USING (checking_peer, checked_peer)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM transferred_points) + row_number() OVER (ORDER BY first_id),
       checking_peer, checked_peer, starts + (first_state <> 'Start')::INT
FROM pairs ANTI JOIN transferred_points USING (checking_peer, checked_peer)
