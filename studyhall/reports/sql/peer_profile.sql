SELECT nickname AS peer,
       (SELECT count(*) FROM checks WHERE checks.peer = nickname) AS attempts,
       (SELECT coalesce(sum(a.xp), 0) FROM (${xp_awards}) AS a WHERE a.peer = nickname)::BIGINT AS xp,
       (SELECT count(DISTINCT check_id) FROM p2p WHERE checking_peer = nickname AND state <> 'Start')
           AS reviews_given,
       coalesce((SELECT b.points_change FROM (${points_change}) AS b WHERE b.peer = nickname), 0) AS points_change,
       (SELECT count(*) FROM (${friendships}) AS f WHERE f.peer = nickname AND f.friend <> f.peer) AS friend_count,
       (SELECT count(DISTINCT r.peer) FROM recommendations AS r
        WHERE r.recommended_peer = nickname AND r.peer <> r.recommended_peer) AS recommended_by,
       (SELECT count(DISTINCT date) FROM time_tracking AS t WHERE t.peer = nickname) AS campus_days,
       (SELECT max(date) FROM (FROM checks UNION ALL BY NAME FROM time_tracking) AS d WHERE d.peer = nickname)
           AS last_active
FROM peers
