WITH moves AS (
    SELECT unnest([checking_peer, checks.peer]) AS peer, unnest([true, false]) AS earns, date
    FROM p2p JOIN checks ON checks.id = check_id
    WHERE state = 'Start'
), days AS (
    SELECT peer, date, count(*) FILTER (earns) AS earned, count(*) FILTER (NOT earns) AS paid
    FROM moves GROUP BY ALL
)
SELECT peer, date, earned, paid,
       (coalesce(points_change, 0) + sum(earned - paid) OVER (PARTITION BY peer ORDER BY date))::BIGINT AS balance
FROM days LEFT JOIN (${points_change}) USING (peer)
