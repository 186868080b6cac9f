SELECT row_number() OVER (ORDER BY checking_peer, checked_peer) AS id, *
FROM (
    SELECT checking_peer, peer AS checked_peer, count(*) FILTER (state IN ('Success', 'Failure')) AS points_amount
    FROM checks JOIN p2p ON check_id = checks.id
    GROUP BY ALL
    HAVING points_amount > 0
)
