SELECT links.peer, recommended_peer, count(*) AS votes
FROM (${friendships}) AS links
JOIN recommendations ON recommendations.peer = friend AND recommended_peer <> links.peer
GROUP BY ALL
