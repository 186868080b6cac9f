SELECT nickname AS peer,
       (SELECT coalesce(sum(points_amount), 0) FROM (${points_pair_net}) WHERE peer1_nickname = nickname)::BIGINT
           AS net_points,
       (SELECT count(*) FROM (${xp_awards}) AS a WHERE a.peer = nickname) AS awards,
       (SELECT coalesce(sum(a.xp), 0) FROM (${xp_awards}) AS a WHERE a.peer = nickname)::BIGINT AS xp,
       nickname IN (${peers_no_exit}) AS stayed
FROM peers
