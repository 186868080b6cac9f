WITH RECURSIVE links AS (${friendships}),
reached(circle, peer) AS (
    SELECT nickname, nickname FROM peers
    WHERE NOT EXISTS (FROM links WHERE peer = nickname AND friend < nickname)
    UNION
    SELECT circle, friend FROM reached JOIN links USING (peer) WHERE friend > circle
)
SELECT *, count(*) OVER (PARTITION BY circle) AS circle_size
FROM (SELECT peer, min(circle) AS circle FROM reached GROUP BY peer)
