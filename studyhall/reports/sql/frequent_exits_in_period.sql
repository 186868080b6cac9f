SELECT peer, count(*) AS exits, count(DISTINCT date) AS exit_days
FROM time_tracking
WHERE state = 2 AND DATE '2024-12-01' - date BETWEEN 0 AND 359
GROUP BY peer
HAVING exits >= 2
