SELECT own.checking_peer AS peer1_nickname, own.checked_peer AS peer2_nickname,
       own.points_amount::BIGINT - coalesce(back.points_amount, 0) AS points_amount
FROM transferred_points AS own
LEFT JOIN transferred_points AS back
    ON (back.checking_peer, back.checked_peer) = (own.checked_peer, own.checking_peer)
