SELECT peer, count(DISTINCT date) FILTER (time < 9 * 3600) AS early_days, count(DISTINCT date) AS arrival_days
FROM time_tracking
WHERE state = 1
GROUP BY peer
HAVING early_days >= 1
