WITH starts AS (
    SELECT p2p.id AS event_id, check_id, peer, epoch(date)::BIGINT + time AS instant
    FROM p2p JOIN checks ON checks.id = check_id
    WHERE state = 'Start'
), swipes AS (
    SELECT peer, epoch(date)::BIGINT + time AS instant, max(id) AS badge_id, arg_max(state, id) AS last_state
    FROM time_tracking GROUP BY ALL
)
SELECT event_id, check_id, peer, badge_id, coalesce(last_state = 1, false) AS on_campus
FROM starts ASOF LEFT JOIN swipes USING (peer, instant)
