SELECT event_id AS id, check_id, checking_peer, state, epoch(try_cast(time AS TIME))::INT AS time, peer, task, date
FROM (${settled_reviews})
WHERE outcome = 'accepted'
