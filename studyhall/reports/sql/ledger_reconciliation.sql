SELECT *, running_points - backfill_points AS difference
FROM (
    SELECT checking_peer, peer AS checked_peer,
           count(*) FILTER (state <> 'Start') AS backfill_points,
           count(*) FILTER (state = 'Start') + (first(state ORDER BY p2p.id) <> 'Start')::INT AS running_points
    FROM p2p JOIN checks ON checks.id = check_id
    GROUP BY ALL
)
WHERE running_points <> backfill_points
