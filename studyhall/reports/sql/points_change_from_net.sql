SELECT peer, sum(points)::BIGINT AS points_change
FROM (
    SELECT unnest([peer1_nickname, peer2_nickname]) AS peer, unnest([1, -1]) * points_amount AS points
    FROM (${points_pair_net})
    WHERE points_amount >= 0 AND peer1_nickname <> peer2_nickname
)
GROUP BY peer
