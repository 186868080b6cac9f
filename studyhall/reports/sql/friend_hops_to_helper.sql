WITH RECURSIVE links AS (${friendships}),
nearest(peer, hops, helper) USING KEY (peer) AS (
    SELECT peer, 0, peer FROM (${completions}) WHERE task = 'ALG10_star_chart'
    UNION ALL
    SELECT friend, min(hops) + 1, min(helper)
    FROM nearest JOIN links USING (peer)
    WHERE friend NOT IN (SELECT peer FROM recurring.nearest)
    GROUP BY friend
)
SELECT nickname AS peer, hops, helper FROM peers LEFT JOIN nearest ON nearest.peer = nickname
