WITH passes AS (
    SELECT checking_peer AS giver, peer AS taker, count(DISTINCT check_id) AS weight
    FROM p2p JOIN checks ON checks.id = check_id
    WHERE state = 'Success' AND checking_peer <> peer
    GROUP BY ALL HAVING weight >= 2
)
SELECT ab.giver AS peer_a, bc.giver AS peer_b, ca.giver AS peer_c,
       least(ab.weight, bc.weight, ca.weight) AS weakest_link
FROM passes AS ab
JOIN passes AS bc ON bc.giver = ab.taker
JOIN passes AS ca ON ca.giver = bc.taker AND ca.taker = ab.giver
WHERE ab.giver < bc.giver AND ab.giver < ca.giver
