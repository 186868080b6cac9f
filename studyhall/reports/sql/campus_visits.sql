WITH swipes AS (
    SELECT *, state = 1 AND lead(state) OVER timeline = 2 AS opens,
           state = 2 AND lag(state) OVER timeline = 1 AS closes,
           lead(id) OVER timeline AS next_id,
           (lead(date) OVER timeline - date) * 86400 + lead(time) OVER timeline - time AS gap
    FROM time_tracking
    WINDOW timeline AS (PARTITION BY peer ORDER BY date, time, id)
)
SELECT id, peer, date, time,
       CASE WHEN opens THEN 'visit' WHEN state = 1 THEN 'no_exit' ELSE 'no_entry' END AS status,
       CASE WHEN opens THEN next_id END AS exit_id,
       CASE WHEN opens THEN gap::BIGINT END AS seconds
FROM swipes
WHERE closes IS NOT TRUE
