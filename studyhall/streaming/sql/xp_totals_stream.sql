SELECT peer, count(*) AS awards, sum(xp_amount)::BIGINT AS xp,
       row_number() OVER (ORDER BY sum(xp_amount) DESC, peer) = 1 AS is_leader
FROM checks JOIN xp AS award ON check_id = checks.id
GROUP BY peer
