SELECT id, peer, date, time, state FROM time_tracking
UNION ALL
SELECT id, peer, date, time, state FROM (${valid_swipes}) WHERE is_new
