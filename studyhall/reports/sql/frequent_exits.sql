SELECT DISTINCT peer, count(*) AS exits
FROM time_tracking
WHERE state = 2 AND DATE '2024-12-01' - date < 360
GROUP BY peer, date
HAVING exits >= 2
