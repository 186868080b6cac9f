WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY peer) AS out_degree
    FROM (SELECT DISTINCT peer, recommended_peer FROM recommendations WHERE peer <> recommended_peer)
), scores(iteration, peer, score) AS (
    SELECT 0, nickname, 1::DOUBLE FROM peers
    UNION ALL
    SELECT iteration + 1, peer,
           0.15 + 0.85 * (coalesce(inflow, 0) + avg(if(peer IN (SELECT peer FROM edges), 0, score)) OVER ())
    FROM scores
    LEFT JOIN (
        SELECT recommended_peer, sum(score / out_degree) AS inflow FROM scores JOIN edges USING (peer) GROUP BY 1
    ) ON recommended_peer = peer
    WHERE iteration < 20
)
SELECT peer, score FROM scores WHERE iteration = 20
