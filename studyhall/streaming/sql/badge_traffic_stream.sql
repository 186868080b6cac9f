SELECT date, time // 3600 AS hour, count(*) FILTER (state = 1) AS entries, count(*) FILTER (state = 2) AS exits
FROM (SELECT DISTINCT peer, date, time, state FROM time_tracking)
GROUP BY ALL
