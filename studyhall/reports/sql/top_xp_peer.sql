SELECT peer, sum(xp_amount)::BIGINT AS xp
FROM checks JOIN xp AS award ON check_id = checks.id
GROUP BY peer
QUALIFY row_number() OVER (ORDER BY sum(xp_amount) DESC, peer) = 1
