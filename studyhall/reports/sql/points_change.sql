SELECT peer, sum(points)::BIGINT AS points_change
FROM (
    SELECT unnest([checking_peer, checked_peer]) AS peer, unnest([1, -1]) * points_amount::BIGINT AS points
    FROM transferred_points
)
GROUP BY peer
